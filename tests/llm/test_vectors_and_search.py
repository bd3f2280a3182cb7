"""Fingerprints, lexical search and whitening against brute-force versions, on small rows
made up here that include nulls, blanks, repeated rows, ties and clashing column names."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barforge.llm import fingerprints, ranking, whitening

EMPTY = "doc_id long, text string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 3000}"
    base = [word() for _ in range(400)]
    copies = []
    for _ in range(40):
        own = base.copy()
        own[rng.randrange(400)] = word()
        copies.append(" ".join(own))
    others = [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return [*copies, *others, " ".join(base), " ".join(base).upper(), None, "", " \t\n", "one", "one two", "Ünï-çode\xa0x É", " ".join(word() for _ in range(70_000))]


def _rows() -> list[tuple]:
    rows = [(i + 7, t, i, "x") for i, t in enumerate(_texts())]
    return [*rows, rows[3], rows[3]]


CLASHING = "doc_id long, text string, fingerprint long, component string"


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _reachable(prints: dict[int, int]) -> dict[int, int]:
    low = {p: min(i for i, q in prints.items() if q == p) for p in prints.values()}
    for _ in low:
        before = dict(low)
        for p in low:
            low[p] = min(low[q] for q in low if (p ^ q).bit_count() <= 2)
        if low == before:
            break
    return low


@pytest.mark.parametrize("crowd", [64, 2])
def test_fingerprint_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rows = _rows()
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    low = _reachable(prints)
    got = fingerprints.group_by_fingerprint(spark.createDataFrame(rows, CLASHING)).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], f"{prints[r[0]]:016x}", low[prints[r[0]]]) for r in rows)


@pytest.mark.parametrize("crowd", [64, 3])
def test_close_pairs_link_what_is_close(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(2)
    start = [rng.getrandbits(64) for _ in range(20)]
    numbers = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in start for _ in range(30)}
    signed = [(n - (1 << 64) if n >> 63 else n,) for n in numbers]
    links = [(a % 2**64, b % 2**64) for a, b in fingerprints.close_pairs(spark.createDataFrame(signed, "fingerprint long")).collect()]
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in links)
    reach = {n: n for n in numbers}
    for _ in numbers:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert reach == _reachable({n: n for n in numbers})


def test_asked_halves_are_never_broadcast(spark):
    """They are 34 times as many as the fingerprints, which Spark's estimate leaves out."""
    plan = fingerprints.close_pairs(spark.range(1000).toDF("fingerprint"))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [half" in plan and "Inner, Build" not in plan


def test_fingerprints_without_ids_or_rows(spark):
    assert fingerprints.group_by_fingerprint(spark.createDataFrame([], EMPTY)).collect() == []
    got = fingerprints.group_by_fingerprint(spark.createDataFrame([(None, "a b"), (None, "c"), (4, "c")], EMPTY)).collect()
    assert sorted((r[0] or 0, r[2] or 0) for r in got) == [(0, 0), (0, 4), (4, 4)]


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(rows: list[tuple], items: dict, top: int) -> list[tuple]:
    docs = [(i, t) for i, text, *_ in rows if i is not None and (t := Counter(_terms(text)))]
    total = sum(sum(t.values()) for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    out = []
    for item, terms in items.items():
        scores = []
        for i, t in docs:
            m = 50 + 50 * sum(t.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 20 * m)) for w in terms if w in t)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return out


@pytest.mark.parametrize(("top", "bundle", "most"), [(50, 256, 500_000), (3, 2, 5)])
def test_search(spark, monkeypatch, top, bundle, most):
    monkeypatch.setattr(ranking, "BUNDLE", bundle)
    monkeypatch.setattr(ranking, "MOST_TERMS", most)
    rows = [*_rows(), (None, "one two", 0, "")]
    texts = _texts()
    items = [(i, texts[i * 9], 0) for i in range(9)] + [(20, None, 0), (21, "", 0), (22, "never seen", 0), (23, "É one", 0), (23, "TWO", 0), (None, "two", 0)]
    terms: dict = {}
    for i, text, _ in items:
        terms.setdefault(i, set()).update(_terms(text))
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, term string").repartition(5)
    got = ranking.search(docs, spark.createDataFrame(items, "item_id long, text string, score int"), top).collect()
    key = lambda r: (-1 if r[0] is None else r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(_ranked(rows, terms, top), key=key)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], EMPTY), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranking.search(docs.limit(0), items).collect() == []
    assert ranking.search(docs, items.limit(0)).collect() == []
    assert ranking.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 16)  # several blocks and tasks
    monkeypatch.setattr(whitening, "BLOCKS", 2)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6))).astype("float32").tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]
    rows = [(i, v, i) for i, v in enumerate([*vectors, *vectors[:1] * 60, *odd])]
    got = whitening.whiten(spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<float>, row long").repartition(4), 4).collect()
    x = np.floor(64 * np.array([*vectors, *vectors[:1] * 60], float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * 211
    assert {r["vec_id"] for r in got} == set(range(210))
    for c in range(4):
        want = (x - total / n) @ axes[:, -1 - c] / math.sqrt(values[-1 - c])
        mine = {r["vec_id"]: r for r in got if r["component"] == c + 1}
        found = np.array([mine[i]["whitened"] for i in range(210)])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-8
        assert all(r["explained"] == pytest.approx(values[-1 - c] / values.sum()) and r["identity_error"] < 1e-9 and r["n"] == n for r in mine.values())
        assert [mine[i]["deviation"] for i in range(210)] == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_whitening_without_spread(spark):
    kind = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).collect() == []
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], kind)).collect()
    assert [r["component"] for r in flat] == [1, 1]
