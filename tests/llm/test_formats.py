"""Token files, vector search, chat formatting and secret scans on small made-up rows."""

from __future__ import annotations

import os

import numpy as np

from barforge.llm import neighbours, secrets, token_files, transcripts
from barforge.llm.wavelet import WaveletMatrix


def test_wavelet_matrix():
    tokens = np.random.default_rng(0).integers(0, 40, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(tokens, 6)
    matrix = WaveletMatrix(matrix.size, [p.tobytes() for p in matrix.planes])
    assert (matrix.tokens() == tokens).all()
    assert [matrix.access(i) for i in range(0, 3000, 101)] == tokens[::101].tolist()
    for token in (0, 7, 39, 50):
        at = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(at) and matrix.count(token, 100, 2000) == ((at >= 100) & (at < 2000)).sum()
        assert [matrix.find(token, k) for k in range(len(at) + 1)] == [*at.tolist(), -1]


def test_token_file_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    texts = {3: "It's one  two\n three ", 1: " lead\tÀ é", 2: None, 7: "", 5: "word " * 500 + " x \n y", 6: "don't  "}
    added = "end <|endoftext|> next", "in<|endoftext|>side a word", "<|endoftext|>", "two  <|endoftext|>  spaces", "line\n <|endoftext|>\n end", "next to all"
    texts |= dict(enumerate(added, 10))
    blanks = "x \xa0 \xa0 y", "a \n \n b", "a\n \nb", "a \n b", "a\n b \t", "\u3000 a\u2003 b", " \xa0"
    texts |= dict(enumerate(blanks, 20))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    token_files.write_token_file(docs, f"{scratch}/tokens", path)
    start = 0
    for row in token_files.read_token_file(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == [*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0] and row["start"] == start
        start += len(ids)


def test_new_words_are_encoded_together_and_forgotten():
    encoder = token_files.WordwiseEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts = ["one two  three", "", "Two one", "four two one", "a b"]
    calls, plain = [], encoder._plain
    want = [plain([text])[0].tobytes() for text in texts]
    encoder._plain = lambda some: calls.append(some) or plain(some)
    assert encoder.encode(texts) == want and len(calls) == 1
    assert encoder._known.keys() == {"one", "two", "b"}
    encoder.forget()
    assert not encoder._known and encoder.encode(texts) == want


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder, looked_up = token_files.WordwiseEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)), []
    encoder._known = Counted()
    texts = ["a b b c b", "", "b c c", "c"]
    assert encoder.encode(texts) == [ids.tobytes() for ids in encoder._plain(texts)]
    assert sorted(looked_up) == ["b", "c"]


def test_nearest(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(400, 8))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (905, rows[0][1])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    every, found = np.vstack([x, x[0]]), 0
    for q in range(0, 400, 20):
        scores = every @ x[q]
        scores[q] = -np.inf
        best = {905 if i == 400 else i for i in np.argsort(-scores)[:5]}
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and all(a["score"] >= b["score"] for a, b in zip(mine, mine[1:]))
        found += len(best & {r["vec_id"] for r in mine})
    assert found >= 0.9 * 100
    assert neighbours.nearest(vectors.limit(0), vectors, 5).count() == 0
    monkeypatch.setattr(neighbours, "GROUP", 7)  # leaves and their queries in several parts and tasks
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert sorted(neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()) == sorted(got)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ties_go_to_the_smaller_id(spark):
    vectors = spark.createDataFrame([(i, [1.0, i % 2 / 4]) for i in range(9)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id = 1"), 5).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [3, 5, 7, 0, 2]


def test_chats(spark):
    """A made-up chat whose last answer has lost its marker."""
    turns = ["System: Be brief.", "User: How are you?", "Assistant: Fine.", "### Human: And now?", "AI: Still fine.\nVery fine.", None, " "]
    pieces = spark.createDataFrame([(1, i, t) for i, t in enumerate(turns)], "conv_id long, piece int, text string")
    rows = transcripts.format_chats(pieces).orderBy("piece").collect()
    assert [r["role"] for r in rows] == ["system", "user", "assistant", "user", "assistant"]
    assert rows[4]["rendered"] == "<|assistant|>\nStill fine.\nVery fine."


def test_long_chats_follow_one_path(spark):
    """Made-up long chats: one turn at a seam and one long run of turns across another have no marker."""
    turns = [("User: " if i % 2 else "Assistant: ") + f"turn {i}" for i in range(900)]
    turns[255] = "turn 255"
    turns[490:540] = [f"turn {i}" for i in range(490, 540)]
    silent = [*["and so on"] * 600, "Assistant: done"]
    pieces = [(c, i, t) for c, chat in ((1, turns), (2, silent), (None, turns[:300]), (3, turns[:9])) for i, t in enumerate(chat)]
    rows = transcripts.format_chats(spark.createDataFrame(pieces, "conv_id long, piece int, text string")).orderBy("piece").collect()
    for c, chat in ((1, turns), (2, silent), (None, turns[:300]), (3, turns[:9])):
        assert [r["role"] for r in rows if r["conv_id"] == c] == [transcripts.ROLES[i] for i in transcripts.viterbi(chat)]


def test_secrets(spark):
    """Made-up credentials among long words and paths."""
    rng = np.random.default_rng(4)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 32)) for _ in range(60)]
    rows = [(i, f'text token = "{k}" end' if i % 2 else f"see internationalization/and/localization{i} there") for i, k in enumerate(keys)]
    docs = spark.createDataFrame([*rows, (99, None), (98, "")], "doc_id long, text string")
    findings = secrets.candidates(docs).selectExpr("*", "int(doc_id % 2) as label")
    found = secrets.find_secrets(docs, secrets.train(findings.where("doc_id < 40"))).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(60) if i % 2}
    assert all(set(r["masked"][4:]) == {"*"} for r in found)


def test_nothing_is_a_secret_without_findings_of_both_labels(spark):
    docs = spark.createDataFrame([(1, "0123456789abcdef0123")], "doc_id long, text string")
    for rows in (docs.limit(0), docs):
        findings = secrets.candidates(rows).selectExpr("*", "1 as label")
        assert secrets.train(findings) is None and secrets.find_secrets(docs, None).count() == 0


def test_only_known_words_cover_a_candidate(spark):
    """The key is made up for the test."""
    docs = spark.createDataFrame([(1, "a local network, address Translation"), (2, "NetworkAddressTranslation"), (3, "qzxkvjwpbnmtrlghdfs")], "doc_id long, text string")
    assert secrets.common_words(docs) == {"local", "network", "address", "translation"}
    assert {r["doc_id"]: r["features"][5] for r in secrets.candidates(docs).collect()} == {2: 1.0, 3: 0.0}


def test_copies_do_not_fill_the_sample(spark, monkeypatch):
    """Made-up findings: ten false alarms with a hundred copies each, and twenty secrets."""
    class Forest:
        def __init__(self, **settings):
            pass

        def fit(self, sample):
            return sorted((r["label"], r["vector"][0]) for r in sample.collect())

    monkeypatch.setattr(secrets, "SAMPLE", 30)
    monkeypatch.setattr(secrets, "RandomForestClassifier", Forest)
    alarms, found = [([float(i)], 0) for i in range(10)], [([100.0 + i], 1) for i in range(20)]
    sample = secrets.train(spark.createDataFrame(alarms * 100 + found, "features array<double>, label int"))
    assert sample == [(label, x[0]) for x, label in alarms + found]
