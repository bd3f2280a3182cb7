"""Secret scans: find candidate credentials and let a random forest drop false alarms.

Any long unbroken run of key characters is a candidate. The forest judges it by its
length, its changes between kinds of characters, how much of it consists of the corpus'
own frequent words, whether it looks like a path, and the words before it. It is trained
on labelled findings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.common import lower_ascii, stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=\-]{16,}")
BEFORE = 24  # characters before a candidate that count as its neighbours
HINTS = re.compile(r"token|secret|passw|pwd|api|key|auth|credential", re.I)
WORDS = 20_000  # frequent words that candidates are compared with, at most
LONGEST = 15  # letters of such a word; candidates are longer
SAMPLE = 50_000  # labelled findings that the forest is fitted on, at most
TREES, DEPTH, SEED = 40, 8, 5

_KINDS = str.maketrans({**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("0123456789", "0")})


def common_words(docs: DataFrame) -> frozenset[str]:
    """The most frequent words of ``docs`` (text), in lower case. Only words that stand alone
    count, so that no part of a candidate becomes one."""
    word = rf"(?<![\p{{L}}0-9+/_=\-])[a-z]{{3,{LONGEST}}}+(?![\p{{L}}0-9+/_=\-])"
    found = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(word), F.lit(0))).alias("word"))
    return frozenset(r["word"] for r in found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(WORDS).collect())


def _covered(secret: str, words: frozenset[str]) -> int:
    """How many characters of a candidate can be covered by words side by side."""
    secret, most = secret.lower(), [0]
    for end in range(1, len(secret) + 1):
        most.append(max([most[-1], *(most[a] + end - a for a in range(max(0, end - LONGEST), end - 2) if secret[a:end] in words)]))
    return most[-1]


def describe(secret: str, before: str, words: frozenset[str]) -> list[float]:
    """The features of one candidate."""
    kinds, n = secret.translate(_KINDS), len(secret)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    shares = [secret.count(c) / n for c in set(secret)]
    return [
        n, changes / n, kinds.count("0") / n, kinds.count("A") / n, -sum(p * math.log2(p) for p in shares),
        _covered(secret, words) / n, float(secret.count("/") + secret.count("-") + secret.count("_")),
        float(bool(HINTS.search(before))), float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
    ]


def candidates(docs: DataFrame, words: frozenset[str] | None = None) -> DataFrame:
    """All candidates in ``docs`` (doc_id, text): doc_id, start (character), secret, before
    (the text just before it) and features. Null texts have none. ``words`` are those of
    ``common_words``, by default of ``docs``."""
    words = common_words(docs) if words is None else words

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, m.start(), m[0], before := text[max(0, m.start() - BEFORE) : m.start()], describe(m[0], before, words))
                for doc_id, text in zip(batch.doc_id, batch.text) for m in CANDIDATE.finditer(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "secret", "before", "features"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    return rows.mapInPandas(scan, "doc_id long, start long, secret string, before string, features array<double>")


def train(findings: DataFrame) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled findings (features, label 0 or 1), SAMPLE different ones at
    most. Each label gets half of the sample, or more if the other has fewer. Without
    findings of both labels there is nothing to learn, and no forest."""
    different = stored(findings.where("label is not null").select("features", F.col("label").cast("double")).distinct(), "findings")
    sizes = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    parts = [
        different.where(F.col("label") == label).orderBy(F.xxhash64("features")).limit(max(SAMPLE // 2, SAMPLE - sizes.get(1 - label, 0)))
        for label in (0, 1)
    ]
    chosen = parts[0].union(parts[1])
    forest = RandomForestClassifier(featuresCol="vector", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return forest.fit(chosen.select(array_to_vector("features").alias("vector"), "label"))


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel | None, least: float = 0.5, words: frozenset[str] | None = None) -> DataFrame:
    """The candidates that the forest takes for secrets: doc_id, start, length, score and the
    secret with all but its first four characters masked. ``words`` as in ``candidates``.
    Without a model there are none."""
    if model is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, start long, length int, score double, masked string")
    judged = model.transform(candidates(docs, words).withColumn("vector", array_to_vector("features")))
    length = F.length("secret")
    masked = F.concat(F.substring("secret", 1, 4), F.repeat(F.lit("*"), length - 4))
    scored = judged.select("doc_id", "start", length.alias("length"), vector_to_array("probability")[1].alias("score"), masked.alias("masked"))
    return scored.where(F.col("score") >= least)
