"""Mixing sources to target weights: how many words each source gives, which documents
give them, and which output shard each drawn copy goes to.

Every source's documents are put in a fixed pseudo-random order and cut into BLOCKS
blocks. A source gives whole passes over its blocks, then the first blocks of one more
pass up to its target. The blocks drawn are dealt to the output shards by a splitting
tree: each node hands its left half a multivariate hypergeometric draw from its
per-source block counts and the rest to its right half, so that the counts stay exact
and every shard is a random sample of the whole mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import count_words, let, stored, table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCKS = 256
SHARDS = 64
SEED = 17

PLAN_SCHEMA = (
    "source string, source_size long, target double, passes int, cut_block int, cut_words double, shard_ends array<long>"
)


def targets(sizes: np.ndarray, weights: Sequence[float], max_repeats: float) -> np.ndarray:
    """Words wanted from each source: shares of the total by weight, none above
    ``max_repeats`` times its own size, the excess shared out again by weight.

    Sources reach their limit in the order of limit over weight, so the share of one
    unit of weight is the largest over all numbers of limited sources.
    """
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    limit = max_repeats * sizes.astype(float)
    order = np.argsort(limit / weight, kind="stable")
    used = np.concatenate([[0.0], np.cumsum(limit[order])[:-1]])
    left = np.cumsum(weight[order][::-1])[::-1]
    share = np.max((sizes.sum() - used) / left, initial=0.0)
    return np.minimum(limit, share * weight)


def deal(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split per-source block counts among shards: one row per shard, columns sum to ``counts``."""
    if shards == 1:
        return counts[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(counts, int(counts.sum()) * half // shards, method="marginals")
    return np.concatenate([deal(left, half, rng), deal(counts - left, shards - half, rng)])


def plan_sources(blocks: DataFrame, weights: Sequence[float], max_repeats: float, shards: int, seed: int) -> DataFrame:
    """One row per source with its target, its passes, where its last pass stops, and
    the running number of its drawn blocks at the end of each shard.

    ``blocks`` holds one row per source with its words per block; the plan of all
    sources is made together, in one task.
    """

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(last=rows.source.isna()).sort_values(["last", "source"]).reset_index(drop=True)
        words = np.array([np.asarray(x, np.int64) for x in rows.words]).reshape(len(rows), BLOCKS)
        size = words.sum(axis=1)
        target = targets(size, weights, max_repeats)
        passes = np.where(size > 0, np.floor(target / np.maximum(size, 1)), 0).astype(int)
        rest = target - passes * size
        before = np.cumsum(words, axis=1) - words
        cut = np.maximum((before <= rest[:, None]).sum(axis=1) - 1, 0)
        drawn = passes * BLOCKS + np.where(rest > 0, cut + 1, 0)
        ends = np.cumsum(deal(drawn.astype(np.int64), shards, np.random.default_rng(seed)), axis=0).T
        return pd.DataFrame({
            "source": rows.source, "source_size": size, "target": target, "passes": passes, "cut_block": cut,
            "cut_words": rest - before[np.arange(len(rows)), cut], "shard_ends": list(ends),
        })

    return blocks.groupBy().applyInPandas(plan, PLAN_SCHEMA)


def plan_mix(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Decide for each document how often the mix takes it, and for which shards.

    ``docs`` needs doc_id and source; ``size`` is a document's size (by default the
    white-space separated words of ``text``, 0 for null). Returns ``document`` (a
    struct of all input columns), size, source_size, target, and shards (one entry for
    each copy taken; empty if none). Null is a source of its own and comes last.
    Rows with the same doc_id and source are taken or left together. Reruns agree.
    """
    size = count_words(F.col("text")) if size is None else size
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.col("source").cast("string").alias("key"),
        size.alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("place"),
    ).withColumn("block", F.shiftrightunsigned("place", 56).cast("int"))
    # An unsigned shift keeps the order of places only within a block, which is all it is used for.
    narrow = rows.select("key", "size", "place", "block")

    sums = narrow.groupBy("key", "block").agg(F.sum("size").alias("words"))
    by_block = F.map_from_entries(F.collect_list(F.struct("block", "words")))
    blocks = sums.groupBy("key").agg(by_block.alias("by_block")).select(
        F.col("key").alias("source"),
        let(F.col("by_block"), lambda known: F.transform(
            F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.coalesce(known[b], F.lit(0))
        )).alias("words"),
    )
    plan = stored(plan_sources(blocks, weights, max_repeats, shards, seed), "mix_plan")

    # Within the block where a source's last pass stops, the place that comes nearest.
    so_far = F.sum("size").over(Window.partitionBy("key").orderBy("place"))
    last = narrow.join(plan, narrow.key.eqNullSafe(plan.source) & (narrow.block == plan.cut_block))
    last = last.select("key", "place", "cut_words", (so_far - F.col("size") / 2).alias("middle"))
    cuts = last.where("cut_words > 0 and middle <= cut_words").groupBy("key").agg(F.max("place").alias("cut_place"))
    plan = stored(plan.join(cuts, plan.source.eqNullSafe(cuts.key), "left").drop("key"), "mix_plan")

    partial = F.when(
        (F.col("target") > F.col("passes") * F.col("source_size"))
        & ((F.col("block") < F.col("cut_block")) | ((F.col("block") == F.col("cut_block")) & (F.col("place") <= F.col("cut_place")))),
        1,
    ).otherwise(0)
    draws = F.slice(F.sequence(F.lit(0), F.lit(max_repeats)), F.lit(1), F.col("passes") + partial)
    shard_of = F.transform(
        draws, lambda p: F.size(F.filter("shard_ends", lambda end: end <= p * BLOCKS + F.col("block"))).cast("int")
    )
    return rows.join(plan, rows.key.eqNullSafe(plan.source), "left").select(
        "document", "size", "source_size", "target", shard_of.alias("shards")
    )


def draw_mix(planned: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: a row for each copy taken, dealt to its shard and shuffled there."""
    copies = planned.select("document", F.posexplode("shards").alias("copy", "shard"))
    # The sort key mixes the copy's number in, so that repeats of a document lie apart.
    order = F.xxhash64(F.col("document.doc_id"), F.col("copy"), F.lit(seed + 1))
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("document.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("n_words"))
    return plan_mix(docs, F.col("n_words")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken")
    )
