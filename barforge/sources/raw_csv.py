"""Raw extract CSV files as landed lines.

Extract files are headed CSVs that name their columns in one of two ways:
``timestamp,open,high,low,close,volume`` or ``UTC,Open,High,Low,Close,Volume``, in
any order. All files of a folder are read in one scan with a declared all-text
schema, and each file's values are found by its own header row; an unknown header
stops the read. The landing log is derived from the storage
listing (path, size, modification time); file contents are not read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.functions.times import nan_to_null
from barforge.schema import BAR_EXTRACTS, SERIES, VALUES
from barforge.session import store_intermediate
from barforge.sources.deliverables import read_or_empty

# Header names of the accepted layouts, in column order.
HEADERS = (
    ("timestamp", "open", "high", "low", "close", "volume"),
    ("UTC", "Open", "High", "Low", "Close", "Volume"),
)

# Column renames from the second layout to the first.
RENAMES = {"UTC": "timestamp", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}

_TEXT = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(6)])

# Text in quotes may hold commas, line breaks and doubled quotes, and keeps its white space.
QUOTED = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The range label a raw file name carries, e.g. ..._raw_2021-01-01_2021-12-31.csv
SEGMENT_IN_NAME = r"(\d{4}-\d{2}-\d{2}_\d{4}-\d{2}-\d{2})"


def file_key(path: F.Column) -> F.Column:
    """A file id from a path. The scheme and leading slashes are dropped first, since
    the file reader and the storage listing spell the same file's URI differently."""
    return F.abs(F.xxhash64(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")))


def _named(name: F.Column) -> F.Column:
    """A column's name in the first layout; null for a name of neither layout."""
    known = {h: h for h in HEADERS[0]} | RENAMES
    return F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.trim(name)]


def _cells(reader: DataFrameReader, paths: str | list[str], folders: tuple[str, ...] = ()) -> DataFrame:
    """All rows of the files as text cells, in file order (``line_no``), and whether a row
    is a header. Columns named in ``folders`` come from folder names, as text."""
    schema = T.StructType(_TEXT.fields + [T.StructField(c, T.StringType()) for c in folders])
    rows = reader.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(paths)
    return rows.withColumns({
        "path": F.col("_metadata.file_path"), "line_no": F.monotonically_increasing_id(), "is_header": _is_header(),
    })


def _is_header() -> F.Column:
    """A row is a header if a cell in it names the time column."""
    times = [h[0].lower() for h in HEADERS]
    return F.coalesce(F.exists(F.array(*_TEXT.names), lambda c: F.lower(F.trim(c)).isin(times)), F.lit(False))


def _lines(cells: DataFrame, *series: F.Column) -> DataFrame:
    """``bar_extracts``-shaped rows, each value taken from the column that its file's header names."""
    names = F.array(*[_named(F.col(c)) for c in _TEXT.names])
    headers = cells.where("is_header").groupBy("path").agg(F.first(names).alias("names"))
    rows = cells.where("not is_header").join(headers, "path", "left")
    unknown = F.raise_error(F.concat(F.lit("missing or unknown header in "), "path")).cast("string")

    def value(name: str) -> F.Column:
        at = F.array_position("names", name)
        return F.when(F.coalesce(at, F.lit(0)) > 0, F.get(F.array(*_TEXT.names), (at - 1).cast("int"))).otherwise(unknown)

    return rows.select(
        file_key(F.col("path")).alias("file_id"), "line_no", *series, value("timestamp").alias("time_text"),
        *[value(c).try_cast("double").alias(c) for c in VALUES],
    )


def raw_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per file: its header row and whether it is one of the accepted layouts."""
    cells = _cells(spark.read, paths)
    header = F.concat_ws(",", *[F.trim(F.col(f"c{i}")) for i in range(6)])
    named = F.array_sort(F.array(*[_named(F.col(c)) for c in _TEXT.names]))
    accepted = F.coalesce(F.array_join(named, ",") == ",".join(sorted(HEADERS[0])), F.lit(False))
    return cells.where("is_header").select("path", header.alias("header"), accepted.alias("accepted"))


def landing_log(spark: SparkSession, paths: str | list[str], source: str, pair: str, side: str) -> DataFrame:
    """An ``extract_files``-shaped log of the raw files from the storage listing:
    file id from the path, landing time from the modification time, and the range
    label from the file name."""
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    return files.select(
        file_key(F.col("path")).alias("file_id"), F.lit(source).alias("source"), F.lit(pair).alias("pair"),
        F.lit(side).alias("side"), F.regexp_extract("path", SEGMENT_IN_NAME, 1).alias("segment"),
        F.lit(None).cast("timestamp").alias("chunk_start"), F.lit(None).cast("timestamp").alias("chunk_end"),
        F.lit("extract").alias("kind"), F.lit(1).alias("attempt"), F.lit("complete").alias("status"),
        F.col("modificationTime").alias("landed_at"), F.col("path").alias("file_name"),
        F.lit(None).cast("string").alias("header"), F.col("length").alias("size_bytes"),
    )


def read_raw_csv(spark: SparkSession, paths: str | list[str], source: str, pair: str, side: str = "bid") -> DataFrame:
    """Data lines of raw extract CSVs as ``bar_extracts``-shaped rows.

    ``file_id`` is a hash of the path. ``line_no`` keeps the order of lines within
    a file (Spark's increasing row id, which follows file order), which is what
    duplicate resolution needs; it is not 1-based. Values are parsed as doubles
    (``NaN`` stays NaN, empty is null); header rows are dropped.
    """
    return _lines(_cells(spark.read, paths), F.lit(source).alias("source"), F.lit(pair).alias("pair"), F.lit(side).alias("side"))


def segment_profile(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows and columns of each raw file (header excluded), from one scan."""
    cells = _cells(spark.read, paths)
    width = sum((F.col(f"c{i}").isNotNull().cast("int") for i in range(1, 6)), F.col("c0").isNotNull().cast("int"))
    return cells.groupBy("path").agg(
        F.count(F.when(~F.col("is_header"), F.lit(1))).alias("rows"),
        F.max(width).alias("columns"),
    )


def _tree(root: str) -> str:
    return f"{root.rstrip('/')}/source=*/side=*/pair=*/segment=*"


def read_raw_tree(spark: SparkSession, root: str) -> DataFrame:
    """Raw range files stored as ``{root}/source=../side=../pair=../segment=../``
    (as the range writer lays them out) as ``bar_extracts``-shaped rows; the series
    comes from the folder names. A root without files has no rows."""
    reader = spark.read.option("basePath", root.rstrip("/"))

    def read(_: T.StructType) -> DataFrame:
        return _lines(_cells(reader, _tree(root), SERIES), *[F.col(c) for c in SERIES])

    return read_or_empty(spark, BAR_EXTRACTS.fields, read)


def raw_tree_log(spark: SparkSession, root: str) -> DataFrame:
    """The landing log of a raw range tree, from its storage listing."""
    fields = [T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
              T.StructField("length", T.LongType()), *[T.StructField(c, T.StringType()) for c in (*SERIES, "segment")]]
    reader = spark.read.format("binaryFile").option("basePath", root.rstrip("/"))
    files = read_or_empty(spark, fields, lambda _: reader.load(_tree(root)))
    return files.select(
        file_key(F.col("path")).alias("file_id"), *[F.col(c).cast("string").alias(c) for c in (*SERIES, "segment")],
        F.lit(None).cast("timestamp").alias("chunk_start"), F.lit(None).cast("timestamp").alias("chunk_end"),
        F.lit("extract").alias("kind"), F.lit(1).alias("attempt"), F.lit("complete").alias("status"),
        F.col("modificationTime").alias("landed_at"), F.col("path").alias("file_name"),
        F.lit(None).cast("string").alias("header"), F.col("length").alias("size_bytes"),
    )


def merge_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """All raw files stored as ``{root}/source=../side=../pair=../segment=../`` as one table,
    a row for each line, with the columns source, pair, side, segment, timestamp and the
    five values.

    Values are found by the names in each file's first line, whatever their order and
    whichever of the two accepted spellings they have. A file that lacks one of the six
    columns stops the read with an error that names it. The time stays the text that the
    file holds, white space, quotes and line breaks included; empty text, NaN and empty
    values are null. Equal lines stay separate rows.
    """
    folders = [T.StructField(c, T.StringType()) for c in (*SERIES, "segment")]
    schema = T.StructType(_TEXT.fields + folders)
    fields = [T.StructField(c, T.StringType()) for c in (*SERIES, "segment", "timestamp")] + [T.StructField(c, T.DoubleType()) for c in VALUES]

    def cells(header: bool) -> DataFrame:
        reader = spark.read.option("basePath", root.rstrip("/")).options(header=header, **QUOTED)
        return reader.schema(schema).csv(_tree(root)).withColumn("path", F.col("_metadata.file_path"))

    def read(_: T.StructType) -> DataFrame:
        names = F.array(*[_named(F.col(c)) for c in _TEXT.names])
        line = F.monotonically_increasing_id()  # rises within a file, which one task reads from its start
        headers = cells(header=False).select("path", names.alias("names"), line.alias("line"))
        headers = store_intermediate(headers.groupBy("path").agg(F.min_by("names", "line").alias("names")), "raw_headers")
        lacking = headers.where(F.size(F.array_except(F.array(*map(F.lit, HEADERS[0])), "names")) > 0)
        if paths := [r["path"] for r in lacking.select("path").limit(5).collect()]:
            raise ValueError(f"raw files without all of the columns {', '.join(HEADERS[0])}: {', '.join(paths)}")

        def value(name: str) -> F.Column:
            return F.element_at(F.array(*_TEXT.names), F.array_position("names", name).cast("int"))

        time = value("timestamp")
        return cells(header=True).join(headers, "path").select(
            *SERIES, "segment", F.when(time != "", time).alias("timestamp"),
            *[nan_to_null(value(c).try_cast("double")).alias(c) for c in VALUES],
        )

    return read_or_empty(spark, fields, read)
