"""Every job as a function of ``(spark, folder)``, where ``folder`` holds the landing
tables as Parquet (``bar_extracts``, ``extract_files``, ``extract_ranges``,
``instruments``). Each returns a DataFrame. Jobs that need a table repeatedly, or whose
product is a set of files, write it while the DataFrame is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import text
from barforge.operators import (
    backfill, causes, clean, corrections, gaps, grid, ingest, landing, market, quality, research, segments,
)
from barforge.plans import extract, publish, refresh
from barforge.schema import DEFAULT_NOTE, SERIES, VALUES
from barforge.session import fresh_folder, store_intermediate
from barforge.sources import deliverables as store
from barforge.sources import raw_csv
from barforge.sources.tables import Landing, load_landing
from barforge.streaming import build as streaming


def _clean(land: Landing) -> DataFrame:
    return clean.keyed_clean_bars(land.bar_extracts, land.extract_files, land.bar_extracts.count())


def _bars(land: Landing) -> DataFrame:
    """Clean bars materialised once for the grid steps that read them repeatedly."""
    return grid.materialise(_clean(land))


def parse_bar_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed line's time text as UTC, classed ok, empty or bad."""
    return ingest.parse_bar_times(load_landing(spark, folder).bar_extracts)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose time text is empty or unreadable, with the raw text and reason."""
    return ingest.quarantined_lines(load_landing(spark, folder).bar_extracts)


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per series and timestamp, the latest-landed file winning."""
    land = load_landing(spark, folder)
    return clean.clean_bars(land.bar_extracts, land.extract_files)


def time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every one-minute grid point of each series between its first and last bar."""
    return grid.time_grid(_bars(load_landing(spark, folder)))


def aligned_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Each series on its continuous one-minute grid, weekends included, gaps flagged."""
    return grid.aligned_bars(_bars(load_landing(spark, folder)))


def _dataset(spark: SparkSession, folder: str, in_order: bool = False) -> DataFrame:
    return grid.build_dataset(_bars(load_landing(spark, folder)), in_order=in_order)


def build_dataset(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The delivered dataset: gap-filled, flagged, weekday-only one-minute bars per series.
    Written as one CSV file per series and returned as stored."""
    root = root or fresh_folder(spark, "dataset")
    return publish.dataset_round_trip(spark, _dataset(spark, folder, in_order=True), root, in_order=True)


def build_dataset_no_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered dataset with gaps left empty (still flagged)."""
    return grid.build_dataset(_bars(load_landing(spark, folder)), fill="none")


def build_dataset_prior_close(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered dataset with flagged minutes as flat bars at the prior close, volume 0."""
    return grid.build_dataset(_bars(load_landing(spark, folder)), fill="prior_close")


def build_dataset_with_weekends(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filled, flagged dataset with Saturday and Sunday minutes kept."""
    return grid.build_dataset(_bars(load_landing(spark, folder)), weekdays_only=False)


# Reports over the grid and the delivered dataset ---------------------------------


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Full-grid gap statistics per series, weekends included."""
    return quality.gap_summary(_bars(load_landing(spark, folder)))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Grid minutes with and without a real bar per series, weekends included."""
    return quality.missing_counts(_bars(load_landing(spark, folder)))


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest clean bar time per series."""
    return quality.time_bounds(_clean(load_landing(spark, folder)))


def dataset_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Total, real and filled delivered rows per series."""
    return quality.dataset_composition(_bars(load_landing(spark, folder)))


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Empty value cells left in the delivered dataset per series and column."""
    return quality.null_audit(_bars(load_landing(spark, folder)))


def edge_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """First and last delivered timestamp of each series."""
    return quality.edge_timestamps(_bars(load_landing(spark, folder)))


def dataset_metadata(spark: SparkSession, folder: str, note: str = DEFAULT_NOTE) -> DataFrame:
    """The metadata record of each delivered series."""
    return quality.dataset_metadata(_bars(load_landing(spark, folder)), note)


def metadata_json(spark: SparkSession, folder: str, note: str = DEFAULT_NOTE) -> DataFrame:
    """Each series' metadata record as a JSON document."""
    meta = dataset_metadata(spark, folder, note)
    return meta.select(*SERIES, text.metadata_json(text.meta_columns()).alias("json"))


def gap_summary_text(
    spark: SparkSession, folder: str, note: str = DEFAULT_NOTE, root: str | None = None
) -> DataFrame:
    """The human-readable gap summary report of each delivered series, also written as
    one text file per series."""
    cols = text.meta_columns()
    reports = dataset_metadata(spark, folder, note).select(
        *SERIES, text.gap_summary_text(cols).alias("summary"), text.gap_summary_body(cols).alias("body")
    ).checkpoint()
    store.write_text(reports, root or fresh_folder(spark, "summary"), "summary", "body")
    return reports.drop("body")


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and UTC weekday, real and filled delivered minutes."""
    return quality.daily_coverage(_bars(load_landing(spark, folder)))


def full_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered weekdays on which a series has no real bar at all."""
    return quality.full_day_gaps(_bars(load_landing(spark, folder)))


def hourly_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and UTC hour of day, the share of synthetic delivered minutes."""
    return quality.hourly_missing_profile(_bars(load_landing(spark, folder)))


def series_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and UTC weekday, when real bars begin and end."""
    return quality.series_day_profile(_bars(load_landing(spark, folder)))


def weekend_bars_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Real weekend bars that the weekday filter removes, per series."""
    return quality.weekend_bars_dropped(_bars(load_landing(spark, folder)))


def filled_volume_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """How much forward-filled volume inflates each series' delivered volume."""
    return quality.filled_volume_inflation(_bars(load_landing(spark, folder)))


def synthetic_bars(spark: SparkSession, folder: str, synthetic: bool = True) -> DataFrame:
    """Only the synthetic (or only the real) rows of the delivered dataset."""
    return quality.synthetic_bars(_dataset(spark, folder), synthetic)


def preview_bars(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first ``n`` delivered rows of each series."""
    return quality.preview_bars(_dataset(spark, folder), n)


def missing_timestamps(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every grid minute without a real open price, weekends included, as ISO text.
    Written as one list per series and returned as stored."""
    root = root or fresh_folder(spark, "missing")
    store.write_missing_list(quality.missing_timestamps(_bars(load_landing(spark, folder))), root)
    return store.read_lines(spark, root, "missing_list").withColumnRenamed("value", "timestamp")


def ohlc_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars whose prices contradict each other or whose volume is negative."""
    return quality.ohlc_violations(clean_bars(spark, folder)).select(*SERIES, "ts", *VALUES)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each series from raw lines to delivered rows."""
    land = load_landing(spark, folder)
    return quality.stage_counts(land.bar_extracts, _bars(land))


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal stretches of consecutive grid minutes without a real bar."""
    return gaps.gap_runs(_bars(load_landing(spark, folder)))


def longest_gaps(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The longest gap runs of each series."""
    return gaps.longest_gaps(gap_runs(spark, folder), top)


def gap_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gap-run length per series."""
    return gaps.gap_length_quantiles(gap_runs(spark, folder))


# Landing log and raw lines -------------------------------------------------------


def ingest_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bar lines with lineage, stored partitioned by source and pair with their
    quarantine; returns the stored typed lines."""
    return refresh.write_ingested(spark, load_landing(spark, folder), fresh_folder(spark, "ingest"))


def offgrid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readable lines whose time is not on a whole minute."""
    return landing.offgrid_lines(load_landing(spark, folder).bar_extracts)


def duplicate_bars_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bar times landed more than once per series, and whether the values disagree."""
    return landing.duplicate_bars_report(load_landing(spark, folder).bar_extracts)


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null and NaN counts per feed and value column in the landed lines."""
    return landing.raw_value_audit(load_landing(spark, folder).bar_extracts)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, counts of readable, empty, bad, off-minute, out-of-chunk and gappy lines."""
    land = load_landing(spark, folder)
    return landing.file_quality_report(land.bar_extracts, land.extract_files)


def out_of_chunk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readable lines outside the day their file was requested for."""
    land = load_landing(spark, folder)
    return landing.out_of_chunk_lines(land.bar_extracts, land.extract_files)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Extract files that landed more than a day after the end of their chunk."""
    return landing.late_files(load_landing(spark, folder).extract_files)


def extract_attempt_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed extraction reliability."""
    return landing.extract_attempt_stats(load_landing(spark, folder).extract_files)


def segment_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and extraction range: chunks requested and completed, and lines landed."""
    land = load_landing(spark, folder)
    return landing.segment_completeness(land.bar_extracts, land.extract_files)


def correction_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per correction file, how many bars it adds, repeats or revises."""
    land = load_landing(spark, folder)
    return landing.correction_effects(land.bar_extracts, land.extract_files)


def timestamp_form_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and file header, lines by the written form of their time text."""
    land = load_landing(spark, folder)
    return landing.timestamp_form_counts(land.bar_extracts, land.extract_files)


def file_line_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, distinct data lines and extra landed copies."""
    land = load_landing(spark, folder)
    return landing.file_line_profile(land.bar_extracts, land.extract_files)


def resume_extraction(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Chunks still lacking a complete file, with the next attempt number; the new
    attempts are recorded in a copy of the landing log kept under ``root`` first."""
    land = load_landing(spark, folder)
    return extract.record_resume_attempts(spark, land.extract_files, root or fresh_folder(spark, "resume"))


# Extraction ranges and fetches ---------------------------------------------------


def year_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year extraction ranges derived from the span of all clean bars."""
    return segments.year_segments(_clean(load_landing(spark, folder)))


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean bar labelled with the extraction range that holds it."""
    land = load_landing(spark, folder)
    return segments.assign_segments(clean_bars(spark, folder), land.extract_ranges).select(
        *SERIES, "ts", "segment"
    )


def extract_bars(spark: SparkSession, folder: str, **request) -> DataFrame:
    """Clean bars of chosen pairs, side and time range, as one provider request."""
    land = load_landing(spark, folder)
    return segments.extract_bars(clean_bars(spark, folder), land.instruments, **request)


def extract_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV files per series and extraction range, and what was stored."""
    land = load_landing(spark, folder)
    return extract.extract_segments(spark, _bars(land), land.extract_ranges,
                                    fresh_folder(spark, "segments"))


def rebuild_from_raw_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw range files of every series, read them back as landed CSV lines
    and build the delivered dataset from those files alone: the round trip a user of
    raw extract files runs."""
    land = load_landing(spark, folder)
    root = fresh_folder(spark, "raw_segments")
    extract.write_raw_segments(clean_bars(spark, folder), land.extract_ranges, root)
    lines = raw_csv.read_raw_tree(spark, root)
    return grid.build_dataset(grid.materialise(clean.keyed_clean_bars(lines, raw_csv.raw_tree_log(spark, root))))


# Cross-series reports ------------------------------------------------------------


def consensus_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, distance in pips from the cross-feed median close."""
    land = load_landing(spark, folder)
    return market.consensus_deviation(clean_bars(spark, folder), land.instruments)


def bid_ask_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and pair quoted on both sides, the bid-ask spread in pips."""
    land = load_landing(spark, folder)
    return market.bid_ask_spread(clean_bars(spark, folder), land.instruments)


def major_close_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Wide panel of the six majors' delivered bid closes per feed and minute."""
    majors = market.major_bids(_clean(load_landing(spark, folder)))
    return market.major_close_panel(grid.build_dataset(grid.materialise(majors)))


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered series with instrument attributes, coverage and real share."""
    land = load_landing(spark, folder)
    return market.series_catalog(quality.dataset_metadata(_bars(land)), land.instruments)


def pair_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct whole minutes with a bar per pair across feeds and sides."""
    return market.pair_coverage_approx(clean_bars(spark, folder))


def backfilled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """One delivered dataset per pair and side, gaps of the best feed closed by the others."""
    return backfill.backfilled_dataset(grid.materialise(backfill.merge_feeds(_bars(load_landing(spark, folder)))))


def gap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Filled minutes of each delivered series by the cause that explains them."""
    land = load_landing(spark, folder)
    return causes.gap_causes(_bars(land), land.extract_files)


def correction_impact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per correction file, the delivered rows that change when it is merged."""
    land = load_landing(spark, folder)
    lines = ingest.typed_lines(land.bar_extracts, land.extract_files, distinct=False)
    return corrections.correction_impact(lines, land.extract_files)


# Research over the delivered dataset ---------------------------------------------


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute, hourly and daily bars of each delivered series."""
    return research.resample_bars(grid.traded_bars(_bars(load_landing(spark, folder))))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the correlation of hourly returns of each two pairs."""
    return research.return_correlations(grid.traded_bars(_bars(load_landing(spark, folder))))


def backtest_breakout(spark: SparkSession, folder: str, n: int = 60) -> DataFrame:
    """The trades of a channel breakout over ``n`` real bars, for each delivered series."""
    land = load_landing(spark, folder)
    traded = store_intermediate(grid.traded_bars(_bars(land)), "traded_bars")
    return research.breakout_trades(traded, land.instruments, n)


# Publishing, checking and refreshing --------------------------------------------


def publish_deliverables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the four deliverables of every series and report what was written."""
    root = root or fresh_folder(spark, "publish")
    return publish.publish_deliverables(spark, _clean(load_landing(spark, folder)), root)


def check_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then reconcile the expected deliverables against a storage listing."""
    root = fresh_folder(spark, "publish")
    land = load_landing(spark, folder)
    bars = _bars(land)
    publish.publish_deliverables(spark, bars, root, materialised=True)
    series = quality.dataset_composition(bars).select(*SERIES)
    return publish.check_artifacts(spark, root, series)


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then check every series' stored deliverables."""
    root = fresh_folder(spark, "publish")
    bars = _bars(load_landing(spark, folder))
    publish.publish_deliverables(spark, bars, root, materialised=True)
    return publish.validate_dataset(spark, root, expected_missing=publish.expected_lists(bars))


def dataset_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivered dataset as per-series CSV and read it back."""
    return publish.dataset_round_trip(spark, _dataset(spark, folder, in_order=True), fresh_folder(spark, "round_trip"), in_order=True)


def upsert_corrections(spark: SparkSession, folder: str, cutoff=None, root: str | None = None) -> DataFrame:
    """Changes from merging files landed after ``cutoff`` into the dataset built
    before it; the changes are applied to a stored dataset as well."""
    land = load_landing(spark, folder)
    if cutoff is None:
        cutoff = refresh.latest_chunk_end(land.extract_files)
    root = root or fresh_folder(spark, "upsert")
    lines = ingest.typed_lines(land.bar_extracts, land.extract_files, distinct=False)
    landed = lines.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
    bars = grid.materialise(clean.resolve_duplicates(landed, land.bar_extracts.count()))
    store.write_dataset(grid.build_dataset(bars, in_order=True), root, in_order=True)
    changes = store_intermediate(refresh.upsert_changes(land, store.read_dataset(spark, root), cutoff, bars), "upsert_changes")
    refresh.apply_changes(spark, root, changes)
    return changes


def rolling_window_refresh(spark: SparkSession, folder: str, as_of=None, days: int = 7) -> DataFrame:
    """The delivered dataset rebuilt for a trailing window of days."""
    return refresh.rolling_window_refresh(load_landing(spark, folder), as_of, days)


def daily_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The scheduled run, ending in a validation of every series."""
    return refresh.daily_refresh(spark, load_landing(spark, folder), root or fresh_folder(spark, "daily"))


# Matches the table of landed lines, be it one file or a folder of part files. A stream
# needs a pattern: a plain path must name a folder.
LINE_TABLE = "bar_extracts.parque[t]"


def stream_build_dataset(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The delivered dataset maintained from a stream of landed line files."""
    land = load_landing(spark, folder)
    root = root or fresh_folder(spark, "stream_build")
    lines = streaming.line_stream(spark, folder, pattern=LINE_TABLE)
    return streaming.stream_build_dataset(spark, lines, land.extract_files, root)


def stream_hourly_completeness(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per series and hour, minutes landed on time versus finally, from a line stream."""
    land = load_landing(spark, folder)
    root = root or fresh_folder(spark, "stream_hourly")
    lines = streaming.line_stream(spark, folder, pattern=LINE_TABLE)
    return streaming.stream_hourly_completeness(spark, lines, land.extract_files, root)


# What rebuild_from_raw_segments returns: the dataset built from the clean bars
# that some extraction range holds (bars outside every range are not written).
REBUILD_FROM_RAW_SEGMENTS_SQL = grid.build_dataset_sql(
    clean.clean_bars_sql(
        bar_filter="EXISTS (SELECT 1 FROM extract_ranges r WHERE ts >= r.start_ts AND ts < r.end_ts + INTERVAL 1 MINUTE)"
    )
)
