"""Writers and readers of the per-series deliverables.

Layout under a publish root, derived here and nowhere else::

    {root}/source={source}/side={side}/pair={pair}/artifact={kind}/part-*

so all four artifacts of a series live under the series' own folder. Every
write uses dynamic partition overwrite: a rerun replaces exactly the
(series, artifact) folders it writes, each as a whole when the job commits, and
leaves other series untouched. Folders are replaced one after the other, so a stop
during the commit can leave some of them old; a rerun replaces them all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.schema import DATASET_COLUMNS, DATASET_FILE, METADATA_FILE, SERIES, VALUES

# Partition order of the series folders.
FOLDER_KEYS = ("source", "side", "pair")
ARTIFACTS = ("dataset", "missing_list", "metadata", "summary")
DATASET_HEADER = ",".join(DATASET_COLUMNS)


def artifact_glob(root: str, kind: str) -> str:
    """Path pattern matching one artifact kind of every series under ``root``."""
    return f"{root.rstrip('/')}/source=*/side=*/pair=*/artifact={kind}"


def _per_series(df: DataFrame, kind: str, order: list[str]) -> DataFrame:
    """One task per series (so one file per series), rows in ``order``. A series is
    bounded by its span in minutes, not by the raw volume, so a task stays bounded.

    The artifact column is added before the sort and sorted on right after the
    series keys: the writer needs rows ordered by its partition columns, and with
    that order as a prefix it keeps ours instead of re-sorting (which could break
    the time order of a large file).
    """
    tagged = df.withColumn("artifact", F.lit(kind))
    return tagged.repartition(*FOLDER_KEYS).sortWithinPartitions(*FOLDER_KEYS, "artifact", *order)


def _write(df: DataFrame, root: str, fmt: str, **options: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FOLDER_KEYS, "artifact")
        .options(**options)
        .format(fmt)
        .save(root)
    )


def _write_in_order(df: DataFrame, kind: str, root: str, fmt: str, **options: str) -> None:
    """Write rows that come with each series in one task and in order (``grid.in_series_order``).
    Spark would sort them by folder again; with a writer open for each series it does not."""
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(10**6))
    try:
        _write(df.withColumn("artifact", F.lit(kind)), root, fmt, **options)
    finally:
        conf.set(setting, before)


def write_dataset(dataset: DataFrame, root: str, in_order: bool = False) -> None:
    """One time-ordered CSV per series with header ``timestamp,open,...,missing_bar``
    and ``missing_bar`` written as True or False. ``in_order`` says that the rows come
    arranged by ``grid.in_series_order``."""
    flag = F.when(F.col("missing_bar"), F.lit("True")).otherwise(F.lit("False")).alias("missing_bar")
    out = dataset.select(*SERIES, "timestamp", *VALUES, flag)
    if in_order:
        _write_in_order(out, "dataset", root, "csv", header="true")
    else:
        _write(_per_series(out, "dataset", ["timestamp"]), root, "csv", header="true")


def write_missing_list(missing: DataFrame, root: str, in_order: bool = False) -> None:
    """One text file per series: ascending ISO timestamps, one per line, no header.
    ``in_order`` as for ``write_dataset``."""
    out = missing.select(*SERIES, F.col("timestamp").alias("value"))
    if in_order:
        _write_in_order(out, "missing_list", root, "text")
    else:
        _write(_per_series(out, "missing_list", ["value"]), root, "text")


def write_text(rows: DataFrame, root: str, kind: str, column: str) -> None:
    """One text file per series holding the series' single ``column`` value."""
    out = rows.select(*SERIES, F.col(column).alias("value"))
    _write(_per_series(out, kind, []), root, "text")


def blank_missing_list(series: DataFrame, root: str) -> None:
    """Replace the stored list of each of ``series`` by a blank one: a folder is only
    rewritten when rows arrive for it, so a list whose gaps have all been filled
    would otherwise stay. Readers and the listing count a blank file as no list."""
    write_missing_list(series.select(*SERIES, F.lit("").alias("timestamp")), root)


def read_or_empty(spark: SparkSession, fields: list[T.StructField], read: Callable[[T.StructType], DataFrame]) -> DataFrame:
    """``read(schema)``, or an empty table of ``fields`` where nothing is stored yet."""
    schema = T.StructType(fields)
    try:
        return read(schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read(spark: SparkSession, root: str, kind: str, fmt: str, fields: list[T.StructField], **options: str) -> DataFrame:
    """Stored files of one artifact kind with a declared schema; none reads as an empty
    table. Series and artifact come from folder names and are text, whatever they look
    like: source 007 is not the number 7."""
    keys = [T.StructField(c, T.StringType()) for c in (*SERIES, "artifact")]
    reader = spark.read.option("basePath", root.rstrip("/")).options(**options).format(fmt)
    return read_or_empty(spark, fields + keys, lambda schema: reader.schema(schema).load(artifact_glob(root, kind)))


def read_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The stored datasets."""
    return _read(spark, root, "dataset", "csv", list(DATASET_FILE.fields), header="true").select(*SERIES, *DATASET_COLUMNS)


def read_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Raw text lines of one artifact kind, with the series columns; blank ones left out."""
    lines = _read(spark, root, kind, "text", [T.StructField("value", T.StringType())])
    return lines.where(F.trim(F.col("value")) != "").select(*SERIES, "value")


def read_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The stored metadata records, parsed with a declared schema into ``meta``
    (kept apart from the folder's series columns, so both can be compared)."""
    lines = read_lines(spark, root, "metadata")
    return lines.select(*SERIES, F.from_json(F.col("value"), METADATA_FILE).alias("meta"))


def list_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Files stored under ``root`` that hold more than a line break: series, artifact
    kind, path and size. File contents are not read; hidden and marker files are
    skipped by the listing."""
    fields = [
        T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
    ]
    files = _read(spark, root, "*", "binaryFile", fields)
    return files.where(F.col("length") > 1).select(*SERIES, "artifact", "path", "length")
