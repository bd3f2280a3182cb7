"""barforge: one-minute FX price bars from landed raw extracts to a clean,
gap-flagged, backtest-ready dataset, expressed as Spark DataFrame jobs.

Layout:
    sources/    typed readers of the landing tables and the deliverable writers/readers
    functions/  column expressions (time-text parsing, UTC formatting, report text)
    operators/  DataFrame -> DataFrame transformations (ingest, clean, grid, fill, reports)
    plans/      end-to-end jobs taking (spark, folder): build, publish, validate, refresh
    streaming/  Structured Streaming versions of the build and of completeness tracking
"""

from barforge import schema

SERIES = schema.SERIES
VALUES = schema.VALUES
DATASET_COLUMNS = schema.DATASET_COLUMNS

__all__ = ["SERIES", "VALUES", "DATASET_COLUMNS", "schema"]
