"""Small helpers shared by the operators: word splitting and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.session import fresh_folder

# White space between words: space and the ASCII controls tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
BATCH = 1000  # texts that a Python worker gets at once, at most
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """The words of a text between separators; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separator), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once. An expression named inside the lambda
    of a higher-order function would be computed anew for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text (as many bytes as characters) takes the
    faster built-in, which changes the same letters there."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back, which cuts
    the lineage: a lost executor costs a re-read, not a recomputation."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(spark: SparkSession) -> int:
    """How many groups to deal work out to: two for each shuffle partition, so that groups
    even out over the tasks and messages between groups stay few. Follows the cluster's
    own setting."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers at most BATCH at a time, so that long ones fit in memory.
    Holds for the session from then on; a smaller setting of its own stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH:
        spark.conf.set(setting, str(BATCH))
