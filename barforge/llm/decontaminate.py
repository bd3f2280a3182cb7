"""Benchmark decontamination by winnowing: find benchmark passages inside documents.

A passage is SPAN consecutive words of a benchmark item (a shorter item is one
passage). Of the hashes of GRAM consecutive words in it, the smallest is its
fingerprint. Documents keep the smallest hash of every such window, so any passage
that a document holds shares its fingerprint with it. Texts with a fingerprint in
common are then read word by word: hits are confirmed and joined to maximal spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import let, lower_ascii, table, words

SPAN = 10
GRAM = 5
# What separates words after lower-casing: all of ASCII but digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _windows(items: Column, length: int) -> Column:
    """All runs of ``length`` consecutive elements, as arrays."""
    return let(items, lambda a: F.when(
        F.size(a) >= length, F.transform(F.sequence(F.lit(1), F.size(a) - length + 1), lambda i: F.slice(a, i, length))
    ))


def fingerprints(hashes: Column, span: int, gram: int = GRAM) -> Column:
    """The distinct smallest gram hashes over all windows of ``span`` word hashes."""
    gram = min(gram, span)
    grams = F.transform(_windows(hashes, gram), lambda g: F.xxhash64(g))
    return F.array_distinct(F.transform(_windows(grams, span - gram + 1), lambda w: F.array_min(w)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the benchmark passages in each document.

    ``docs`` needs text, ``benchmark`` item_id and text. Returns ``document`` (a struct
    of all input columns), n_words, spans (maximal runs of hit words, first and last
    word from 0) and items (ids of items with a passage there, as sorted strings).
    Null and empty texts have no words and no hits; equal texts get equal results;
    items without words or id name no passage.
    """
    passages = _passages(benchmark)
    spans = [r["span"] for r in passages.select("span").distinct().collect()]  # SPAN lengths at most
    tokens = words(lower_ascii(F.col("text")), SEPARATOR)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    keyed = keyed.withColumn("key", F.unhex(F.md5("text"))).withColumn("tokens", tokens)

    # Which passages may a text hold? Fingerprints meet here; nothing else is compared.
    hashes = keyed.select("key", F.transform("tokens", lambda w: F.xxhash64(w)).alias("hashes"))
    none = F.array().cast("array<bigint>")
    prints = F.flatten(F.array(none, *[F.coalesce(fingerprints(F.col("hashes"), s), none) for s in spans]))
    shared = hashes.select("key", F.explode(prints).alias("print")).join(passages, "print").select("key", "passage", "span")
    candidates = shared.groupBy("key").agg(F.collect_set(F.struct("span", "passage")).alias("likely"))

    # Read those texts once each: where does a likely passage stand?
    texts = keyed.select("key", "text").join(candidates, "key").groupBy("key").agg(
        F.first("text").alias("text"), F.first("likely").alias("likely")
    )
    texts = texts.select("key", tokens.alias("tokens"), "likely")
    found = texts.select("key", F.flatten(F.array(*[_hits(s) for s in spans] or [_hits(SPAN)])).alias("hits")).where(F.size("hits") > 0)
    merged = found.select("key", _merge(F.array_sort("hits")).alias("spans"))
    items = (
        found.select("key", F.explode(F.array_distinct(F.transform("hits", lambda h: h["passage"]))).alias("passage"))
        .join(_items(benchmark), "passage").groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    leaks = merged.join(items, "key", "left")
    return keyed.select("document", "key", F.size("tokens").cast("long").alias("n_words")).join(leaks, "key", "left").select(
        "document",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _items(benchmark: DataFrame) -> DataFrame:
    """Each item's passages: item_id (string) and passage (its words joined by spaces)."""
    tokens = words(lower_ascii(F.col("text")), SEPARATOR)
    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), tokens.alias("tokens")).where(F.size("tokens") > 0)
    passages = F.when(F.size("tokens") < SPAN, F.array("tokens")).otherwise(_windows(F.col("tokens"), SPAN))
    return rows.select("item_id", F.explode(passages).alias("tokens")).select("item_id", F.array_join("tokens", " ").alias("passage")).distinct()


def _passages(benchmark: DataFrame) -> DataFrame:
    """The distinct passages with their length and fingerprint."""
    rows = _items(benchmark).select("passage").distinct().withColumn("tokens", F.split("passage", " "))
    hashes = F.transform("tokens", lambda w: F.xxhash64(w))
    prints = F.lit(None).cast("array<bigint>")
    for span in range(SPAN, 0, -1):
        prints = F.when(F.size("tokens") == span, fingerprints(hashes, span)).otherwise(prints)
    return rows.select("passage", F.size("tokens").alias("span"), F.explode(prints).alias("print"))


def _hits(span: int) -> Column:
    """Where the likely passages of this length start in ``tokens``."""
    likely = F.transform(F.filter("likely", lambda x: x["span"] == span), lambda x: x["passage"])
    runs = let(F.col("tokens"), lambda t: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(t) - span, F.lit(0))),
        lambda i: F.struct(i.alias("first"), (i + span - 1).alias("last"), F.array_join(F.slice(t, i + 1, span), " ").alias("passage")),
    ))
    return let(likely, lambda known: F.filter(runs, lambda r: F.array_contains(known, r["passage"])))


def _merge(hits: Column) -> Column:
    """Overlapping or touching hits, in order, as maximal spans."""
    kind = "array<struct<first:int,last:int>>"

    def add(spans: Column, hit: Column) -> Column:
        end = F.element_at(spans, -1)
        new = F.struct(hit["first"].alias("first"), hit["last"].alias("last"))
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], hit["last"]).alias("last"))
        return F.when((F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1)["last"] + 1 >= hit["first"]),
                      F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(spans, F.array(new))).cast(kind)

    return F.aggregate(hits, F.array().cast(kind), add)


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of how many items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return find_leaks(docs, table(spark, folder, "benchmark")).select(
        "document.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
