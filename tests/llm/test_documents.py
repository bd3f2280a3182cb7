"""Document operators against brute-force versions, on small made-up texts that include
nulls, blanks, repeated rows and a column whose name the operators use themselves."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from barforge.llm import decontaminate, mixing, repeats, similarity, toxicity

SCHEMA = "doc_id long, text string, source string, size string"


def _text(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def _corpus() -> list[tuple]:
    rng = random.Random(1)
    base, passage = _text(rng, 120), _text(rng, 30)
    texts = [base, base, base.replace("w1", "W1", 3), " ".join(base.split()[:115]), None, "", " \n\t ", "one two", "One two"]
    texts += [f"{_text(rng, 40)}\n{passage}  {_text(rng, 5)}" for _ in range(4)] + [_text(rng, 3000)]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, passage, "a", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_corpus(), SCHEMA)


def _words(text: str | None, lower: bool = False) -> list[str]:
    return ((text or "").lower() if lower else (text or "")).split()


def test_repeats(docs):
    rows = [(2**62 if i is None else i, _words(t)) for i, t, *_ in _corpus()]
    first: dict = {}
    for i, w in rows:
        for j in range(len(w) - 12):
            first[tuple(w[j : j + 13])] = min(i, first.get(tuple(w[j : j + 13]), i))
    want = []
    for i, w in rows:
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = repeats.remove_repeats(docs).collect()
    assert sorted((2**62 if r[0] is None else r[0], *r[1:]) for r in got) == sorted(want)


def test_similarity(docs):
    rows = [(i, _words(t, True)) for i, t, *_ in _corpus() if i is not None]
    sets = [(i, {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    low = {i: i for i, _ in sets}
    for _ in sets:  # spread the smallest id along the links until it has reached everyone
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similarity.link_documents(docs.where("doc_id is not null")).collect()}
    assert got == {(i, len(s), low[i]) for i, s in sets}


def test_leaks(spark, docs):
    base = _corpus()[0][1].split()
    items = [(1, " ".join(base[20:45])), (2, "ONE two"), (3, None), (4, ""), (1, " ".join(base[20:45])), (5, "never seen")]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r["document"]["doc_id"]: (r["items"], [tuple(s) for s in r["spans"]]) for r in found}
    assert len(found) == len(_corpus())
    assert all(got[i] == (["1"], [(20, 44)]) for i in range(4))
    assert got[7] == got[8] == (["2"], [(0, 1)])
    assert all(got[i] == ([], []) for i in (4, 5, 6, 9, 13, None))


def test_mix(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, rng.randrange(5, 40)), "abc"[min(i % 10, 2)] if i % 7 else None, "x") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3001, None, "a", None), (3002, "", "z", None)], SCHEMA)
    planned = mixing.plan_mix(docs)
    got = planned.selectExpr("document.source", "size", "target", "size * size(shards) as taken", "source_size").collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 40 and t <= 3 * size[s] for s, t in target.items())
    mixed = mixing.draw_mix(planned)
    assert mixed.columns == docs.columns and mixed.count() == planned.selectExpr("sum(size(shards))").first()[0]
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.plan_mix(docs).selectExpr("document.source", "size", "target", "size * size(shards) as taken", "source_size").collect()), key=str)


def test_toxicity(spark):
    """The insult is a made-up word; it is learned from the labels."""
    rng = random.Random(3)
    rows = [(i, _text(rng, 30) + (" you blorf. Blorf" if i % 4 == 0 else "") + " plain words", "a", "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).select("document.doc_id", "score").collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert scores[900] == scores[901] < 0.5


def test_grammar_prices_clauses():
    grammar = toxicity.Grammar({"blorf": 2.0})
    plain, aimed, denied, quoted = (grammar.features(t)[1] for t in ("a blorf", "you blorf", "not a blorf", "he wrote blorf"))
    assert denied < plain < aimed and quoted < aimed
    threat, victim = (grammar.features(t)[1] for t in ("they burn wood", "they burn you"))
    assert 0 < threat < victim
    assert grammar.features("you and they said not")[1] == 0
    assert grammar.features("a blorf. a wall. a blorf")[0] > grammar.features("a blorf. a wall")[0]
    assert grammar.features("You aren't a blorf")[1] == grammar.features("you aren\u2019t a blorf")[1] < aimed


def test_toxic_words_are_counted_by_document(spark):
    # Made-up texts; rows with the same id are one document.
    rows = [(i, f"du vollpfosten{i % 2} Vollpfosten{i % 2}", 1) for i in range(8)]
    rows += [(0, "du vollpfosten1", 1), (9, "du guter", 0), (10, "du", 0)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity._lexicon(sample)
    assert found["voll*"] == pytest.approx(math.log(8.5 / 0.5)) and "du" not in found
    entries = [row[0] for row in sample.where("doc_id = 9").select(toxicity._entries("text")).collect()]
    assert entries == [["du", "guter", "gute*"]]
