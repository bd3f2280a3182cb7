"""N-gram Jaccard join: link documents whose sets of word shingles overlap enough.

Documents that a set of n shingles can link with hold at least T = 0.75 n of them.
Shingles are ordered by how many documents hold them; the inverted lists of the n - T + 1
rarest are short and are joined, and whoever appears in none of them is out. The long lists
of the other shingles are never read: each candidate's whole set is compared with the
other by binary search, and pairs that reach the required overlap are linked.

Groups of near copies would make all their pairs candidates. So each inverted list is
first tried against one of its documents, and lists are merged only between documents
that those links have not joined yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import spread, stored, table
from barforge.llm.components import components
from barforge.llm.grams import runs, word_hashes

SHINGLE = 5
HUBS = 8  # documents of its own that each inverted list is tried against
PERCENT = 75  # least similarity: shared shingles per hundred of the union
_LOW = np.uint64(2**32 - 1)

COUNTS = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("low", pa.binary()), ("docs", pa.binary())])
SHARED = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("low", pa.binary()), ("docs", pa.binary())])
SETS = "doc_id long, n_shingles long, node long, shingles binary, n_alone int, n_rare int"


def _sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of all texts in a row, and where each text's end. A text
    with fewer than SHINGLE words has its whole sequence as one."""
    words, ends = word_hashes(texts, lower=True)
    begins = ends - np.diff(ends, prepend=0)
    hashes, starts = runs(words, ends, SHINGLE)
    text = np.searchsorted(ends, starts, side="right")
    short = np.flatnonzero((ends > begins) & (ends - begins < SHINGLE))
    whole = [np.uint64(int.from_bytes(hashlib.blake2b(words[begins[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")) for i in short]
    hashes, text = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(ends)), side="right")


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | hashes & _LOW


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """One row per document: its set's size, a hash that names the set (node), and for sets
    that may have partners the shingles, rarest first, with how many of them count as short lists.

    A set whose shingles mostly stand in no other document can't reach the overlap with
    any; it carries no shingles on.
    """
    parts = spread(docs.sparkSession)
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), bucket.alias("bucket")).groupBy("bucket")

    def count(group: pa.Table) -> pa.Table:
        """How many documents of a group hold each shingle."""
        found, docs = np.unique(_keys(_sets(group["text"])[0], parts), return_counts=True)
        part, number = (found >> np.uint64(32)).astype(np.int64), group["bucket"][0].as_py()
        new = np.flatnonzero(np.append(True, part[1:] != part[:-1]))[: len(found)]
        return pa.Table.from_pylist([
            {"part": int(part[a]), "bucket": number, "low": (found[a:b] & _LOW).astype("<u4").tobytes(), "docs": docs[a:b].astype("<u4").tobytes()}
            for a, b in zip(new, np.append(new[1:], len(found)))
        ], COUNTS)

    def total(group: pa.Table) -> pa.Table:
        """For each group, its shingles that several documents hold, with their number."""
        lows = [np.frombuffer(x, "<u4") for x in group["low"].to_pylist()]
        docs = np.frombuffer(b"".join(group["docs"].to_pylist()), "<u4")
        source = np.repeat(np.arange(len(lows)), [len(x) for x in lows])
        _, inverse = np.unique(np.concatenate(lows), return_inverse=True)
        docs = np.bincount(inverse, docs)[inverse].astype("<u4")
        kept = np.flatnonzero(docs > 1)
        cuts, low = np.searchsorted(source[kept], np.arange(1, len(lows))), np.concatenate(lows)
        part = group["part"][0].as_py()
        return pa.Table.from_pylist([
            {"bucket": b, "part": part, "low": low[i].tobytes(), "docs": docs[i].tobytes()}
            for b, i in zip(group["bucket"].to_pylist(), np.split(kept, cuts)) if len(i)
        ], SHARED)

    def order(group: pa.Table, shared: pa.Table) -> pa.Table:
        """The sets of a group, their shingles in the common order of rarity."""
        hashes, ends = _sets(group["text"])
        known = np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(low, "<u4").astype(np.uint64) | np.uint64(part << 32)
            for part, low in zip(shared["part"].to_pylist(), shared["low"].to_pylist())
        )])
        number = np.frombuffer(b"".join(shared["docs"].to_pylist()), "<u4")
        rank = np.argsort(known)
        known, number = known[rank], number[rank]
        docs = np.ones(len(hashes), np.int64)
        if len(known):
            keys = _keys(hashes, parts)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            docs = np.where(known[at] == keys, number[at], 1).astype(np.int64)
        rows = []
        for doc_id, a, b in zip(group["doc_id"].to_pylist(), ends - np.diff(ends, prepend=0), ends):
            n, own, held = int(b - a), hashes[a:b], docs[a:b]
            node = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None
            row = {"doc_id": doc_id, "n_shingles": n, "node": node, "shingles": None, "n_alone": None, "n_rare": None}
            need = -(-PERCENT * n // 100)
            if n and np.count_nonzero(held > 1) >= need:
                by_rarity = np.lexsort((own, held))
                row |= {"shingles": own[by_rarity].tobytes(), "n_alone": int(np.count_nonzero(held == 1)), "n_rare": n - need + 1}
            rows.append(row)
        return pa.Table.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("shingles", pa.binary()),
            ("n_alone", pa.int32()), ("n_rare", pa.int32()),
        ]))

    counts = dealt.applyInArrow(count, "part int, bucket int, low binary, docs binary")
    shared = counts.groupBy("part").applyInArrow(total, "bucket int, part int, low binary, docs binary")
    return dealt.cogroup(shared.groupBy("bucket")).applyInArrow(order, SETS)


def _short_lists(sets: DataFrame) -> DataFrame:
    """The inverted lists of each set's rarest shingles: shingle, node, size, place."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rare = [np.frombuffer(s, np.int64)[a:n] for s, a, n in zip(b.shingles, b.n_alone, b.n_rare)]
            n = [len(r) for r in rare]
            places = [a + np.arange(k) for a, k in zip(b.n_alone, n)]
            yield pd.DataFrame({
                "shingle": np.concatenate([np.zeros(0, np.int64), *rare]), "node": np.repeat(b.node.to_numpy(), n),
                "size": np.repeat(b.n_shingles.to_numpy(), n), "place": np.concatenate([np.zeros(0, np.int64), *places]),
            })

    return sets.mapInPandas(entries, "shingle long, node long, size long, place long")


def _needed(size: Column, other: Column) -> Column:
    """Shared shingles that two sets of these sizes need to be linked."""
    return F.ceil(F.lit(PERCENT) * (size + other) / F.lit(100 + PERCENT))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) that reach the overlap, by binary search of one set in the other."""
    @F.pandas_udf("boolean")
    def enough(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.sort(np.frombuffer(b, np.uint64))
            both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            out.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    own = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(own, "a").join(other, "b").where(enough("left", "right")).select("a", "b")


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """The different pairs of sets that meet in a list, are in different groups and, by
    their places there, can still share enough."""
    left = F.least(*[F.col(f"{x}size") - F.col(f"{x}place") for x in (one, other)])
    apart = F.col(f"{one}component") != F.col(f"{other}component")
    met = rows.where(apart & (left >= _needed(F.col(f"{one}size"), F.col(f"{other}size"))))
    nodes = F.col(f"{one}node"), F.col(f"{other}node")
    return met.select(F.greatest(*nodes).alias("a"), F.least(*nodes).alias("b")).distinct()


def _unjoined(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that still hold sets of different groups."""
    lists = lists.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = lists.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return stored(lists.join(apart.select("shingle"), "shingle"), "short_lists")


def link_documents(docs: DataFrame) -> DataFrame:
    """Find each document's group: all documents that links lead to.

    ``docs`` needs doc_id and text. Documents are linked when their sets of SHINGLE-word
    shingles (A-Z in lower case) have a Jaccard similarity of PERCENT hundredths or more;
    shorter texts have one shingle, their whole sequence. Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group. Null, empty and blank texts are linked
    with nothing. Other columns are ignored.
    """
    every = stored(_shingle_sets(docs), "shingle_sets")
    sets = every.where("shingles is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"),
        F.first("n_alone").alias("n_alone"), F.first("n_rare").alias("n_rare"),
    )
    sets = stored(sets, "different_sets")
    entries = _short_lists(sets)
    several = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    lists = stored(entries.join(several, "shingle").withColumn("component", F.col("node")), "short_lists")

    # Each list against a few of its documents: near copies join here, without pairs among
    # them. First the same few documents serve all lists, then each list picks its own.
    fields, links = ("node", "size", "place", "component"), None
    for orders in ([F.col("node")], [F.xxhash64("node", "shingle", F.lit(i)) for i in range(HUBS)]):
        picks = F.array_distinct(F.array(*[F.min_by(F.struct(*fields), order) for order in orders]))
        hubs = lists.groupBy("shingle").agg(picks.alias("hubs")).select("shingle", F.explode("hubs").alias("hub"))
        hubs = hubs.select("shingle", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in fields])
        found = _linked(_pairs(lists.join(hubs, "shingle"), "", "hub_"), sets)
        links = stored(found if links is None else links.union(found), "links")
        lists = _unjoined(lists, components(links))

    # What those links left apart: merge the lists between different groups.
    one, other = (lists.select("shingle", *[F.col(c).alias(x + c) for c in fields]) for x in ("a_", "b_"))
    met = one.join(other, "shingle").where("a_component < b_component")
    groups = components(links.union(_linked(_pairs(met, "a_", "b_"), sets)))

    grouped = every.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    lowest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, "group", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def group_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_documents(table(spark, folder, "documents"))
