"""Structured Streaming jobs over landed bar lines.

Both jobs read the line files as a file stream and write through
``foreachBatch`` into tables keyed by the micro-batch id. The file source
replays a failed batch with the same files under the same id, and each batch
overwrites its own ``batch_id`` folder, so a restart after a stop neither
loses nor repeats lines; the streaming checkpoint records which files were
committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.times import on_minute
from barforge.operators.ingest import PARSE_BAR_TIMES_SQL, typed_lines, with_parsed_time
from barforge.plans import upkeep
from barforge.schema import BAR_EXTRACTS, SERIES

KEYS = list(SERIES)


def line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Landed line files as a stream, with the declared line schema. ``pattern`` matches
    files in ``folder``, or folders there that hold part files."""
    reader = spark.readStream.schema(BAR_EXTRACTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id").parquet(path)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_build_dataset(spark: SparkSession, lines: DataFrame, extract_files: DataFrame, root: str) -> DataFrame:
    """Maintain the delivered dataset under ``root`` as line files arrive.

    Each micro-batch quarantines its empty and bad time text and brings the days that its
    other lines change up to date, with all minutes filled from them. Late lines that start
    a series earlier, fill a gap or replace a duplicate therefore revise exactly the days
    they affect. A replayed batch replaces its own versions of those days. Returns the
    dataset as stored.
    """
    root = root.rstrip("/")
    days = f"{root}/days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_time(batch)
        _write_batch(
            parsed.where(F.col("status") != "ok").select(
                "file_id", "line_no", *KEYS, "time_text", F.col("status").alias("reason")
            ),
            f"{root}/quarantine", batch_id,
        )
        upkeep.update_days(batch.sparkSession, days, typed_lines(batch, extract_files, distinct=False), batch_id - 1, batch_id)

    _run(lines, handle, f"{root}/_checkpoint")
    return upkeep.dataset(upkeep.points(spark, days))


def stream_hourly_completeness(spark: SparkSession, lines: DataFrame, extract_files: DataFrame, root: str) -> DataFrame:
    """Per series and UTC hour: distinct whole minutes with a readable line in the
    end (``bars_final``) and those carried by a file that landed at most three hours
    after the hour began (``bars_on_time``).

    The stream is joined to the static landing log for ``landed_at``; each batch
    stores its (series, hour, minute, on_time) rows, de-duplicated within the
    batch, and the final counts de-duplicate across batches.
    """
    root = root.rstrip("/")
    minutes_path = f"{root}/minutes"
    log = extract_files.select("file_id", "landed_at")
    ok = with_parsed_time(lines).where((F.col("status") == "ok") & on_minute(F.col("ts")))
    hour = F.date_trunc("hour", F.col("ts"))
    rows = ok.join(log, "file_id", "left").select(
        *KEYS, hour.alias("hour"), "ts",
        F.coalesce(F.col("landed_at") <= hour + F.expr("INTERVAL 3 HOURS"), F.lit(False)).alias("on_time"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy(*KEYS, "hour", "ts").agg(F.max("on_time").alias("on_time"))
        _write_batch(per, minutes_path, batch_id)

    _run(rows, handle, f"{root}/_checkpoint")
    stored = spark.read.schema(rows.schema).parquet(minutes_path)
    per_minute = stored.groupBy(*KEYS, "hour", "ts").agg(F.max("on_time").alias("on_time"))
    return per_minute.groupBy(*KEYS, "hour").agg(
        F.count(F.when(F.col("on_time"), F.lit(1))).alias("bars_on_time"),
        F.count(F.lit(1)).alias("bars_final"),
    )


# What stream_hourly_completeness holds once every line has been processed.
STREAM_HOURLY_COMPLETENESS_SQL = f"""
WITH ok AS (
  SELECT p.source, p.pair, p.side, p.ts, f.landed_at
  FROM (SELECT l.*, q.ts, q.status FROM (SELECT DISTINCT ON (file_id, line_no) * FROM bar_extracts) l
        JOIN ({PARSE_BAR_TIMES_SQL}) q USING (file_id, line_no)) p
  LEFT JOIN extract_files f USING (file_id)
  WHERE p.status = 'ok' AND epoch_us(p.ts) % 60000000 = 0
)
SELECT source, pair, side, date_trunc('hour', ts) AS hour,
       count(DISTINCT ts) FILTER (WHERE landed_at <= date_trunc('hour', ts) + INTERVAL 3 HOUR) AS bars_on_time,
       count(DISTINCT ts) AS bars_final
FROM ok GROUP BY ALL
"""
