"""Substring de-duplication: remove passages that an earlier document already holds.

Every text is tiled with non-overlapping blocks of BLOCK words, the anchors. Any passage
of WINDOW = 2 * BLOCK - 1 words or more covers a whole anchor wherever it stands, so the
rolling runs of BLOCK words that probe the anchors meet every repeated passage. Hits are
extended to windows of WINDOW words, whose earliest document keeps them; overlapping
windows join up to maximal repeats, which all later documents lose.

Documents are dealt to groups; a group meets the others through tables of hashes that
are dealt out by hash. A hash travels once for each group however often the group holds
it, so a passage that a third of all documents share weighs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import spread, table
from barforge.llm.grams import member, runs, word_hashes

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
LAST = np.iinfo(np.int64).max  # stands for a null doc_id

_LOW = np.uint64(2**32 - 1)


def _binary(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def _split(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts values, and where each new value begins in it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(values) else np.zeros(0, np.int64)


def _text_of(ends: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))


PRINTS = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("low", pa.binary()), ("anchor", pa.binary()), ("many", pa.binary())])
HITS = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("low", pa.binary())])
WINDOWS = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("window", pa.binary()), ("doc", pa.binary())])
LATER = pa.schema([("bucket", pa.int32()), ("window", pa.binary())])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take from each text the words that belong to passages of earlier documents.

    ``docs`` needs doc_id and text. A word goes if a window of WINDOW words around it
    also stands in a document with a smaller doc_id; windows are judged on the texts as
    given. Returns doc_id, n_words, n_removed and text (kept words joined by single
    spaces). Null texts count as empty; null ids come after all others; rows with equal
    ids don't take words from each other. Other columns are ignored.
    """
    parts = spread(docs.sparkSession)
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    grouped = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), bucket.alias("bucket"))

    def probe(group: pa.Table) -> pa.Table:
        """The different runs of BLOCK words in a group of documents: is it an anchor there,
        and do several of its documents hold it?"""
        words, ends = word_hashes(group["text"])
        hashes, starts = runs(words, ends, BLOCK)
        text = _text_of(ends)[starts]
        aligned = (starts - (ends - np.diff(ends, prepend=0))[text]) % BLOCK == 0
        order, new = _split(hashes)
        if not len(new):
            return PRINTS.empty_table()
        found, text = hashes[order][new], text[order]
        anchor = np.logical_or.reduceat(aligned[order], new)
        many = np.maximum.reduceat(text, new) > np.minimum.reduceat(text, new)
        part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
        order, new = _split(part)
        number = group["bucket"][0].as_py()
        return _binary([
            {"part": int(part[i[0]]), "bucket": number, "low": (found[i] & _LOW).astype("<u4").tobytes(),
             "anchor": np.packbits(anchor[i]).tobytes(), "many": np.packbits(many[i]).tobytes()}
            for i in np.split(order, new[1:])
        ], PRINTS)

    def meet(group: pa.Table) -> pa.Table:
        """For each group of documents, its runs that are an anchor somewhere and stand in
        more than one document."""
        lows = [np.frombuffer(x, "<u4") for x in group["low"].to_pylist()]
        flags = {c: np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(low)) for x, low in zip(group[c].to_pylist(), lows)]) for c in ("anchor", "many")}
        source = np.repeat(np.arange(len(lows)), [len(x) for x in lows])
        low = np.concatenate(lows)
        order, new = _split(low)
        sizes = np.diff(np.append(new, len(low)))
        hit = np.logical_or.reduceat(flags["anchor"][order], new) & ((sizes > 1) | np.logical_or.reduceat(flags["many"][order], new))
        kept = np.sort(order[np.repeat(hit, sizes)])
        buckets, part = group["bucket"].to_pylist(), group["part"][0].as_py()
        cuts = np.searchsorted(source[kept], np.arange(1, len(lows)))
        return _binary([{"bucket": b, "part": part, "low": low[i].tobytes()} for b, i in zip(buckets, np.split(kept, cuts)) if len(i)], HITS)

    def extend(group: pa.Table, hits: pa.Table) -> pa.Table:
        """Windows around the hits, each with the group's earliest document that holds it."""
        if not len(group) or not len(hits):
            return WINDOWS.empty_table()
        known = np.sort(np.concatenate([
            np.frombuffer(low, "<u4").astype(np.uint64) | np.uint64(part << 32)
            for part, low in zip(hits["part"].to_pylist(), hits["low"].to_pylist())
        ]))
        words, ends = word_hashes(group["text"])
        hashes, starts = runs(words, ends, BLOCK)
        hit = np.zeros(len(words) + 1, np.int64)
        hit[starts + 1] = member(((hashes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | hashes & _LOW, known)
        before = np.cumsum(hit)
        windows, starts = runs(words, ends, WINDOW)
        near = before[starts + WINDOW - BLOCK + 1] > before[starts]
        windows, doc = windows[near], _ids(group)[_text_of(ends)[starts[near]]]
        order, new = _split(windows)
        if not len(new):
            return WINDOWS.empty_table()
        found, first = windows[order][new], np.minimum.reduceat(doc[order], new)
        part = ((found >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
        order, new = _split(part)
        number = group["bucket"][0].as_py()
        return _binary([{"part": int(part[i[0]]), "bucket": number, "window": found[i].tobytes(), "doc": first[i].tobytes()} for i in np.split(order, new[1:])], WINDOWS)

    def settle(group: pa.Table) -> pa.Table:
        """For each group of documents, its windows that an earlier document elsewhere holds."""
        lists = [np.frombuffer(x, np.uint64) for x in group["window"].to_pylist()]
        source = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        window, doc = np.concatenate(lists), np.frombuffer(b"".join(group["doc"].to_pylist()), np.int64)
        order, new = _split(window)
        earliest = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.append(new, len(window))))
        late = np.sort(order[doc[order] > earliest])
        cuts = np.searchsorted(source[late], np.arange(1, len(lists)))
        return _binary([{"bucket": b, "window": window[i].tobytes()} for b, i in zip(group["bucket"].to_pylist(), np.split(late, cuts)) if len(i)], LATER)

    def remove(group: pa.Table, later: pa.Table) -> pa.Table:
        """Cut the repeats out of a group's texts."""
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in later["window"].to_pylist())]))
        words, ends = word_hashes(group["text"])
        windows, starts = runs(words, ends, WINDOW)
        doc = _ids(group)[_text_of(ends)[starts]]
        order, new = _split(windows)
        gone = member(windows, known)
        if len(new):
            earliest = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.append(new, len(windows))))
            gone[order] |= doc[order] > earliest
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, starts[gone] + WINDOW, -1)
        removed = np.cumsum(edge)[:-1] > 0
        begins = ends - np.diff(ends, prepend=0)
        counts = np.append(0, np.cumsum(removed))
        n_removed = counts[ends] - counts[begins]
        kept = []
        for text, a, b, n in zip(group["text"], begins, ends, n_removed):
            split = (text.as_py() or "").encode().split()
            kept.append(b" ".join([w for w, r in zip(split, removed[a:b]) if not r] if n else split).decode())
        return pa.table({"doc_id": group["doc_id"], "n_words": pa.array(ends - begins, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string())})

    dealt = grouped.groupBy("bucket")
    prints = dealt.applyInArrow(probe, "part int, bucket int, low binary, anchor binary, many binary")
    hits = prints.groupBy("part").applyInArrow(meet, "bucket int, part int, low binary")
    windows = dealt.cogroup(hits.groupBy("bucket")).applyInArrow(extend, "part int, bucket int, window binary, doc binary")
    later = windows.groupBy("part").applyInArrow(settle, "bucket int, window binary")
    return dealt.cogroup(later.groupBy("bucket")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def _ids(group: pa.Table) -> np.ndarray:
    return group["doc_id"].fill_null(LAST).to_numpy()


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses, and a digest of those it keeps."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
