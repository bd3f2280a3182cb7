"""Lexical search: documents ranked for each item by the weights of the terms they share.

Terms are owned by successive stages, rare ones first. Items travel in bundles: a bundle
meets the inverted lists of one stage after the other, block of documents by block, and
carries the scores its documents have gathered so far. A document that can't reach the
best ones of its block any more, whatever the later stages add, is left behind.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import lower_ascii, stored, table, words

TOP = 50
BUNDLE = 256  # items in a bundle
# Stages own terms by the share of documents that hold them: up to these, then the rest.
SHARES = (1 / 64, 1 / 8)
MOST_TERMS = 500_000  # item terms that each task may know; with more, all terms are indexed
SATURATION = 1_000_000  # a term adds less than this times its weight

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

INDEX = "block long, term string, places array<int>, counts array<int>, docs array<long>, lengths array<int>"
STATE = "block long, bundle int, item long, places array<int>, scores array<long>, docs array<long>"


def _indexer(wanted: set[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Inverted lists of one batch of documents after the other, for the wanted terms.

    Each batch is a block. Its first row has no term and lists the documents and their
    lengths; the others list places in it and how often the term stands there.
    """
    known = wanted and {t.encode() for t in wanted}
    kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    schema = pa.schema(list(zip((c.split()[0] for c in INDEX.split(", ")), kinds)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            docs, lengths, lists = [], [], {}
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                terms = (text.as_py() or "").encode().translate(_SPACED).split()
                if not terms:
                    continue
                for term, count in Counter(terms if known is None else filter(known.__contains__, terms)).items():
                    places, counts = lists.setdefault(term, ([], []))
                    places.append(len(docs))
                    counts.append(count)
                docs.append(doc)
                lengths.append(len(terms))
            rows = [(None, None, None, docs, lengths), *((t.decode(), p, c, None, None) for t, (p, c) in lists.items())]
            columns = [[first + number] * len(rows), *map(list, zip(*rows))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema=schema)

    return index


def _adder(documents: int, terms: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds a stage's terms to the scores of one bundle in one block."""

    def add(held: pa.Table, owned: pa.Table) -> pa.Table:
        columns = {c: owned[c] for c in owned.column_names}
        listing = next(i for i, t in enumerate(columns["term"]) if not t.is_valid)
        docs = np.array(columns["docs"][listing].values)
        average = 50 + 50 * np.array(columns["lengths"][listing].values, np.int64) * documents // terms
        scores, rest = {}, {}
        for row in range(held.num_rows):
            score = scores[held["item"][row].as_py()] = np.zeros(len(docs), np.int64)
            score[np.array(held["places"][row].values)] = np.array(held["scores"][row].values)
        for row in range(owned.num_rows):
            if row == listing:
                continue
            places, counts = np.array(columns["places"][row].values), np.array(columns["counts"][row].values, np.int64)
            added = columns["weight"][row].as_py() * (1_000_000_000 * counts // (1000 * counts + 20 * average[places]))
            for item, later in zip(columns["items"][row].as_py(), columns["later"][row].as_py()):
                if item not in scores:
                    scores[item] = np.zeros(len(docs), np.int64)
                scores[item][places] += added
                rest[item] = later * SATURATION
        out = []
        for item, score in scores.items():
            places = np.flatnonzero(score)
            if len(places) > top:
                least = np.partition(score[places], -top)[-top]
                places = places[score[places] + rest.get(item, 0) >= least] if item in rest else places
            out.append((item, places, score[places], docs[places]))
        first = held if held.num_rows else owned
        keys = [pa.array([first[c][0].as_py()] * len(out), k) for c, k in (("block", pa.int64()), ("bundle", pa.int32()))]
        items, *lists = zip(*out) if out else [()] * 4
        kinds = (pa.int32(), pa.int64(), pa.int64())
        arrays = [*keys, pa.array(items, pa.int64()), *(pa.array(x, pa.list_(k)) for x, k in zip(lists, kinds))]
        return pa.table(arrays, names=[c.split()[0] for c in STATE.split(", ")])

    return add


def _weight(documents: int, holding: Column) -> Column:
    return F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * holding + 1)))


def _item_terms(items: DataFrame) -> DataFrame:
    """item (a number), item_id, bundle and terms of each item. Rows that share an id are
    one item with the terms of all their texts."""
    terms = items.select("item_id", F.explode_outer(F.array_distinct(words(lower_ascii(F.col("text").cast("string")), SEPARATOR))).alias("term"))
    once = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).withColumn("item", F.monotonically_increasing_id())
    return stored(once, "items")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents that score highest for each item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns item_id, rank (from 1), doc_id and score. A document scores, for each different
    term of the item, the term's weight times a share that grows with its occurrences and
    shrinks with the document's length; equal scores rank by doc_id. Documents and items
    with null or empty texts match nothing. Rows without doc_id take no part; each other row
    is a document of its own, so repeated rows rank one after the other. Rows that share an
    item_id, null included, are one item.
    """
    spark = docs.sparkSession
    result = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    asked = _item_terms(items)
    terms = asked.select("item", F.explode("terms").alias("term"))
    known = [r["term"] for r in terms.select("term").distinct().limit(MOST_TERMS + 1).toLocalIterator()]
    small = len(known) <= MOST_TERMS
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    index = stored(rows.mapInArrow(_indexer(set(known) if small else None), INDEX), "inverted_lists")
    blocks = index.where("term is null")
    documents, length = blocks.agg(
        F.sum(F.size("docs")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))
    ).first()
    if not documents or not known:
        return spark.createDataFrame([], result)
    bundles = -(-asked.count() // BUNDLE)
    holding = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    stage = sum(((F.col("df") > share * documents).cast("int") for share in SHARES), F.lit(0))
    owned = terms.join(holding, "term").withColumns({"weight": _weight(documents, F.col("df")), "stage": stage})
    # For each item and term: the weight of all terms that later stages own.
    later = Window.partitionBy("item").orderBy("stage").rangeBetween(1, Window.unboundedFollowing)
    owned = owned.withColumn("later", F.coalesce(F.sum("weight").over(later), F.lit(0)))
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle")
    owners = stored(owned.groupBy("stage", bundle, "term", "weight").agg(
        F.collect_list(F.struct("item", "later")).alias("users")
    ).select("stage", "bundle", "term", "weight", F.col("users.item").alias("items"), F.col("users.later").alias("later")), "term_owners")
    listing = blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
    state = spark.createDataFrame([], STATE)
    add = _adder(documents, length, top)
    for number in range(len(SHARES) + 1):
        own = owners.where(F.col("stage") == number).drop("stage")
        lists = index.join(F.broadcast(own) if small else own, "term").unionByName(listing, allowMissingColumns=True)
        state = state.groupBy("block", "bundle").cogroup(lists.groupBy("block", "bundle")).applyInArrow(add, STATE)
    hits = state.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("hit")).select("item", F.col("hit.docs").alias("doc_id"), F.col("hit.scores").alias("score"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = hits.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
