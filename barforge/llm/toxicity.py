"""Toxicity by a weighted finite-state grammar over the clauses of a text.

Five small transducers read the word classes of a clause. Two put a price on it: one for
insults, one for threats, which cost more once their victim is named. Three change that
price: it rises when a person is addressed, and falls after a negation and inside reported
speech. Their composition runs over each clause that holds an insult or threat; all other
clauses cost nothing. The insults and their weights are learned from labelled documents,
and a logistic curve turns a document's clause prices into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from barforge.llm.common import small_batches, stored, table

SAMPLE = 20_000  # labelled documents that the grammar is fitted on, at most
STEMS = (4, 5, 6, 7, 8)  # lengths of word beginnings that may enter the lexicon beside whole words
LEAST_TOXIC = 4  # toxic documents that an entry must occur in
PURITY = 0.9  # share of toxic documents among those that an entry occurs in
EVIDENCE = 4  # entries wanted for each toxic document

WORD = re.compile(r"[^\W\d_]+n't\b|[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")

# Closed word classes in the languages of the corpus (English, French, German, Spanish).
CLASSES = {
    "threat": "kill hurt destroy burn tuer frapper töten schlagen matar golpear".split(),
    "target": "you your he she they him her them tu vous toi du ihr dich tú usted ustedes".split(),
    "negation": "not never no isn't aren't wasn't don't doesn't didn't won't can't pas jamais nicht nie kein nunca jamás".split(),
    "report": "said says wrote writes called quoted dit écrit sagte schrieb dijo escribió".split(),
}


class Step(NamedTuple):
    """An arc: the next state, what the word adds to the clause's price, for each unit of
    the word's weight, and a factor on what the other parts add there."""

    to: int
    pay: float = 0.0
    factor: float = 1.0


class Transducer(NamedTuple):
    """States from 0 and arcs by (state, word class). A class without an arc keeps the
    state and the price."""

    states: int
    arcs: dict[tuple[int, str], Step]


PRICED = ("insult", "threat")
INSULT = Transducer(1, {(0, "insult"): Step(0, pay=1.0)})
THREAT = Transducer(2, {(0, "threat"): Step(1, pay=1.0), (1, "threat"): Step(1, pay=1.0), (1, "target"): Step(0, pay=0.5)})
TARGET = Transducer(2, {(0, "target"): Step(1), **{(1, p): Step(1, factor=1.5) for p in PRICED}})
NEGATION = Transducer(2, {(0, "negation"): Step(1), **{(1, p): Step(0, factor=0.5) for p in PRICED}})
REPORT = Transducer(2, {(0, "report"): Step(1), **{(1, p): Step(1, factor=0.5) for p in (*PRICED, "target")}})


def compose(*parts: Transducer) -> Transducer:
    """One transducer that walks all parts at once, adds what they pay and multiplies their factors."""
    classes = {c for part in parts for _, c in part.arcs}
    number = {states: i for i, states in enumerate(product(*(range(part.states) for part in parts)))}
    arcs = {}
    for states, i in number.items():
        for c in classes:
            steps = [part.arcs.get((s, c), Step(s)) for part, s in zip(parts, states)]
            factor = float(np.prod([step.factor for step in steps]))
            arcs[i, c] = Step(number[tuple(step.to for step in steps)], sum(step.pay for step in steps) * factor)
    return Transducer(len(number), arcs)


GRAMMAR = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)


class Grammar:
    """The composed transducer with a lexicon: word (or beginning, written ``abcd*``) to weight."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.classes = {w: c for c, ws in CLASSES.items() for w in ws}
        self.stems = sorted({len(w) - 1 for w in lexicon if w.endswith("*")})

    def weight(self, word: str) -> float:
        found = [self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:n] + "*", 0.0) for n in self.stems)]
        return max(found) or (1.0 if self.classes.get(word) == "threat" else 0.0)

    def clause(self, words: list[str], weights: dict[str, float]) -> float:
        """Price of one clause."""
        state, total = 0, 0.0
        for word in words:
            kind = self.classes.get(word)
            if word in weights and kind != "threat":
                kind = "insult"
            if kind:
                state, pay, _ = GRAMMAR.arcs[state, kind]
                total += pay * weights.get(word, 1.0)
        return total

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Summed price, dearest clause and number of priced clauses of a text."""
        text = (text or "").lower().replace("\u2019", "'")
        weights = {w: x for w in set(WORD.findall(text)) if (x := self.weight(w))}
        if not weights:
            return 0.0, 0.0, 0.0
        prices = [self.clause(words, weights) for c in CLAUSE_END.split(text) if not weights.keys().isdisjoint(words := WORD.findall(c))]
        return float(np.log1p(sum(prices))), max(prices, default=0.0), float(np.log1p(len(prices)))


class Model(NamedTuple):
    lexicon: dict[str, float]
    curve: tuple[float, ...]  # bias, then one weight for each feature


UNTRAINED = Model({}, (-2.0, 0.0, 0.0, 0.0))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most SAMPLE labelled documents with different texts, chosen by a hash of their id."""
    once = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))  # SAMPLE rows of two numbers
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    return rows.groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))


def _entries(text: str) -> Column:
    """The different words of a text and their beginnings, as the lexicon writes them."""
    def forms(word: Column) -> Column:
        return F.array(word, *[F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEMS])

    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))
    return F.array_distinct(F.array_compact(F.flatten(F.transform(words, forms))))


def _lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and beginnings that nearly only toxic documents hold.

    Taken one by one, each time the one that helps most toxic documents still short of
    EVIDENCE entries, so that words of a few copied texts add nothing once the common
    insults are in.
    """
    # Rows that share an id are one document here. A space keeps the words of its texts apart.
    texts = [F.concat_ws(" ", F.collect_list(text)) for text in ("text", F.when(F.col("toxic") == 1, F.col("text")))]
    docs = stored(sample.groupBy("doc_id").agg(texts[0].alias("text"), texts[1].alias("toxic_text")), "toxicity_texts")
    toxic = docs.select("doc_id", F.explode(_entries("toxic_text")).alias("entry"))
    bad = stored(toxic.groupBy("entry").agg(F.count("*").alias("bad")).where(F.col("bad") >= LEAST_TOXIC), "toxic_entries")
    # Only those few are counted in all documents.
    rates = docs.select(F.explode(_entries("text")).alias("entry")).join(bad, "entry").groupBy("entry", "bad").agg(F.count("*").alias("all"))
    found = toxic.join(rates.where(F.col("bad") >= PURITY * F.col("all")), "entry").select("entry", "bad", "all", "doc_id").toPandas()
    holders = {e: set(g) for e, g in found.groupby("entry").doc_id}
    rate = found.drop_duplicates("entry").set_index("entry")
    short, lexicon = dict.fromkeys(found.doc_id, EVIDENCE), {}
    while holders:
        gain = {e: sum(short[d] > 0 for d in ds) for e, ds in holders.items()}
        best = min(gain, key=lambda e: (-gain[e], e))
        if gain[best] < LEAST_TOXIC:
            break
        for d in holders.pop(best):
            short[d] -= 1
        lexicon[best] = float(np.log((rate["bad"][best] + 0.5) / (rate["all"][best] - rate["bad"][best] + 0.5)))
        holders = {e: ds for e, ds in holders.items() if gain[e] >= LEAST_TOXIC}
    return lexicon


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), 0.01)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return tuple(w)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn lexicon and curve from labelled documents (labels: doc_id, toxic 0 or 1).

    Fits on at most SAMPLE documents. Without any toxic one among them the lexicon is
    empty and only threats are priced. Without any labelled document nothing is known to be
    toxic, and every text gets the low score of UNTRAINED.
    """
    small_batches(docs.sparkSession)
    sample = stored(_sample(docs, labels), "toxicity_sample")
    lexicon = _lexicon(sample)
    rows = sample.select("toxic", _features(F.col("text"), lexicon).alias("features")).toPandas()
    if rows.empty:
        return UNTRAINED
    x = np.array(rows.features.tolist()).reshape(-1, 3)
    return Model(lexicon, _fit(x, rows.toxic.to_numpy(float)))


def _features(text: Column, lexicon: dict[str, float]) -> Column:
    @F.arrow_udf(ArrayType(DoubleType()))
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(lexicon)
        for batch in texts:  # one text after the other, so that a batch is held once
            yield pa.array([grammar.features(t.as_py()) for t in batch], pa.list_(pa.float64()))

    return features(text)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text from 0 to 1. Returns ``document`` (a struct of all input columns)
    and score. Null and empty texts get the score of a text without priced clauses."""
    small_batches(docs.sparkSession)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    bias, *weights = model.curve
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(bias))
    scored = packed.withColumn("features", _features(F.col("document.text").cast("string"), model.lexicon))
    return scored.select("document", (1 / (1 + F.exp(-total))).alias("score"))


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of the labelled ones.

    A fifth, chosen by a checksum of the doc_id, is held out of training so that the
    scores there show how well the grammar does on unseen documents.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, table(spark, folder, "labels").where(~held_out))
    return score(docs, model).select("document.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
