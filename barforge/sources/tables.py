"""Readers of the landing tables, each with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barforge.schema import TABLE_SCHEMAS
from barforge.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The landed inputs of one build: raw bar lines, the landing log and reference tables."""

    bar_extracts: DataFrame
    extract_files: DataFrame
    extract_ranges: DataFrame
    instruments: DataFrame


def load_landing(spark: SparkSession, folder: str) -> Landing:
    """Open the four landing tables stored as Parquet under ``folder``."""
    use_utc(spark)
    return Landing(**{n: read_table(spark, folder, n) for n in TABLE_SCHEMAS})
