"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Weekdays, calendar days and the delivered ``...Z`` text are all defined in
    UTC, and Spark evaluates ``weekday``/``date_format`` in the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must store intermediate tables or deliverables without an explicit
    path put them below this folder, which every executor can reach.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/barforge/{name}/{uuid.uuid4().hex}"


# Rows that one task sorts, about.
ROWS_IN_TASK = 1_000_000


def deal(rows: DataFrame, expected: int | None, *keys: str) -> DataFrame:
    """Rows dealt out to tasks by ``keys``, about ROWS_IN_TASK to each if their number is
    ``expected``. Left to itself, Spark sizes tasks by compressed bytes, and a task of very
    regular rows, such as minutes in order, then takes several GB of memory."""
    tasks = [max(rows.sparkSession.sparkContext.defaultParallelism, -(-expected // ROWS_IN_TASK))] if expected else []
    return rows.repartition(*tasks, *keys)


# Folders of intermediate tables that this process has written.
_intermediate: list[str] = []


def store_intermediate(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in a fresh folder, and read back."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    _intermediate.append(path)
    # The second version of the format stores whole numbers by their differences, which are small in sorted rows.
    df.write.options(**{"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def drop_intermediate(spark: SparkSession) -> int:
    """Delete the intermediate tables this process has written so far and return how
    many there were. Call it once the results built on them are stored: DataFrames that
    jobs returned earlier can no longer be computed afterwards."""
    dropped = 0
    while _intermediate:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_intermediate.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        dropped += 1
    return dropped
