"""Near copies by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are matched by multi-index hashing. Each is filed in two tables, one for
each half. If two fingerprints differ in at most two bits, they differ in at most one bit
of the first half or agree in the second, so looking up all first halves one bit away,
and the second half as it is, meets every such pair; the whole distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from barforge.llm.common import stored, table
from barforge.llm.components import components

WORDS = 3  # words in a shingle
HASH_SEED = 42
BITS = 2  # fingerprints link at this distance or less; the two lookups are made for 2
CROWD = 64  # a table entry with more fingerprints is matched by their neighbourhoods instead
_SLICE = 1 << 16  # shingles hashed at once

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None) -> int:
    """The SimHash of a text: a bit is set if over half of the hashes of its word shingles,
    repeats included, have it set. A text of fewer words is one shingle; one without words,
    or null, gives 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(WORDS))) if len(words) >= WORDS else iter([words])
    total, ones = 0, np.zeros(64, np.int64)
    while hashes := [xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, _SLICE)]:
        total += len(hashes)
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(np.array([fingerprint(t) for t in batch], np.uint64).view(np.int64))


def _flips(value: Column, bits: range) -> Column:
    """A number and all those that differ from it in one of the given bits."""
    return F.array(value, *[value.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in bits])


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most BITS bits apart.

    ``prints`` holds different numbers in the column fingerprint. Most links are the close
    pairs themselves. Where more than CROWD fingerprints share a half, pairs could grow with
    the square of their number, so there each one is filed under itself and the 64 numbers one
    bit away: two are at most two bits apart exactly if they meet under a number, and all
    that meet there are tied to the smallest.

    Each fingerprint asks for 34 halves. Spark sizes such rows by the table they are made from,
    so the join is told not to broadcast them: they would not fit in the driver.
    """
    own = F.col("fingerprint")
    first, second = F.shiftrightunsigned(own, 32), own.bitwiseAND(F.lit(0xFFFFFFFF))

    def entries(firsts: Column) -> DataFrame:
        halves = F.concat(F.transform(firsts, lambda h: F.struct(F.lit(0).alias("half"), h.alias("value"))),
                          F.array(F.struct(F.lit(1).alias("half"), second.alias("value"))))
        return prints.select(own, F.explode(halves).alias("entry")).select("entry.*", "fingerprint")

    filed = entries(F.array(first))
    asked = entries(_flips(first, range(32)))
    sizes = filed.groupBy("half", "value").count()
    crowded = stored(sizes.where(F.col("count") > CROWD).select("half", "value"), "crowded_halves")
    sparse = filed.join(crowded, ["half", "value"], "left_anti").withColumnRenamed("fingerprint", "a")
    pairs = sparse.join(asked.hint("merge"), ["half", "value"]).select("a", own.alias("b"))
    pairs = pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= BITS))
    dense = asked.join(crowded, ["half", "value"], "left_semi").select("fingerprint").distinct()
    meeting = dense.select(own, F.explode(_flips(own, range(64))).alias("point"))
    lowest = meeting.groupBy("point").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))  # 65 at most
    met = lowest.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.union(met)


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at BITS bits or less.

    Takes doc_id and text, ignores other columns and returns, for each row, doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that can be
    reached over links. Null and empty texts have the fingerprint 0 and are linked like any
    other. Repeated rows come back repeatedly. Rows without an id are grouped too, but
    never name a group: its id is null if no row in it has one.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), _fingerprints(F.col("text").cast("string")).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    reach = components(close_pairs(prints.select("fingerprint")))
    tied = prints.join(reach.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    tied = tied.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = tied.groupBy("component").agg(F.min("first").alias("component_id"))
    named = tied.join(lowest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return group_by_fingerprint(table(spark, folder, "documents"))
