"""The corpus pipeline: from raw documents to tokenised training data.

Each stage takes (spark, docs, folder), works on all documents that the stage before it
kept, and returns a DataFrame; ``run`` writes each result to the shared folder and reads
it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import decontaminate, mixing, similarity, token_files, toxicity
from barforge.llm.common import stored, table
from barforge.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that are likelier toxic than not."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return toxicity.score(docs, model).where("score < 0.5").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id.

    Documents without an id come last. Rows that share an id but not their text are
    different documents; rows that share both count as one.
    """
    row, name = F.xxhash64("doc_id", "text"), "row"
    while name in [c.lower() for c in docs.columns]:
        name = f"_{name}"
    groups = similarity.link_documents(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias(name), "component_id")
    ids = docs.select(row.alias(name), F.struct(F.col("doc_id").isNull(), "doc_id", row.alias("row")).alias("place"))
    kept = groups.distinct().join(ids, name).groupBy("component_id").agg(F.min("place").alias("first"))
    kept = kept.select(F.col("first.row").alias(name))
    return docs.withColumn(name, row).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    leaks = decontaminate.find_leaks(docs, table(spark, folder, "benchmark"))
    return leaks.where(F.size("spans") == 0).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks; repeated documents appear repeatedly."""
    return mixing.draw_mix(mixing.plan_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as a token file, in its shuffled order, and return what the file holds:
    each document's place, number of ids and checksum."""
    path = fresh_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_file(docs, path, tokenizer, keep_order=True)
    return token_files.digest(token_files.read_token_file(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
