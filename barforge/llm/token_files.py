"""Tokenised output: documents as token ids in wavelet-matrix shards.

A token file is a Parquet table with one row per shard: the ids of its documents in
ascending document order as the bit-planes of a wavelet matrix, and the directory of
its documents. One row answers token access, counting and occurrence lookup without
decoding the others (``WaveletMatrix``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import table
from barforge.llm.wavelet import WaveletMatrix
from barforge.session import fresh_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SHARD_TOKENS = 1 << 20  # a shard closes with the document that reaches this many ids
KNOWN_WORDS = 400_000  # encoded words that a task remembers; then it forgets the later half
TEXTS = 500  # texts that are encoded together

SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
)


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer splits before every space that a word follows and never merges
    across that split, so the ids of a text are those of its pieces ``" word"`` in
    a row. Texts in which white space of any kind follows a space are encoded whole, and so
    are texts that hold one of the tokenizer's added tokens, as white space before it is
    split differently.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([r" ([\s\v\x1C-\x1F\x{85}\pZ]|$)", *added])  # texts that are not encoded word by word
        size = self._tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self._starts = np.array([(self._tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._known: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        # The fast form leaves out the places of the ids in the text.
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[str], ids: np.ndarray) -> None:
        """Cut the ids of new words, encoded in one text, where a leading space begins."""
        cuts = (4 * np.flatnonzero(self._starts[ids])).tolist()
        if len(cuts) == len(words):
            pieces = map(ids.tobytes().__getitem__, map(slice, cuts, [*cuts[1:], 4 * len(ids)]))
        else:
            pieces = (i.tobytes() for i in self._plain([" " + w for w in words]))
        self._known.update(zip(words, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers. New words of all
        texts are encoded together, which takes less time than text by text."""
        if len(self._known) > KNOWN_WORDS:  # frequent words come early
            self._known = dict(islice(self._known.items(), KNOWN_WORDS // 2))
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, self._whole)
        split = pc.split_pattern(pc.if_else(whole, "", column), " ")
        firsts = pc.if_else(whole, column, pc.list_element(split, 0)).to_pylist()
        ends = split.offsets.to_numpy()
        later = np.ones(ends[-1], bool)  # pieces with a leading space
        later[ends[:-1]] = False
        words = split.values.filter(later).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in different if w not in self._known]
        ids, *starts = self._plain(["".join([" " + w for w in new]), *firsts])
        self._remember(new, ids)

        # One entry for each different word and each first piece, taken in the order of the texts.
        order = np.empty(len(later), np.int64)
        order[later] = words.indices.to_numpy()
        order[~later] = np.arange(len(starts)) + len(different)
        pieces = [*map(self._known.__getitem__, different), *(start.tobytes() for start in starts)]
        _, places, data = pa.array(pieces, pa.large_binary()).take(pa.array(order)).buffers()
        cuts = np.frombuffer(places, np.int64)[ends].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]

    def forget(self) -> None:
        """Give back the memory of the words. Workers live on after a task and take part in
        other work, which needs that memory."""
        self._known = {}


_encoders: dict[str, WordwiseEncoder] = {}


def _encoder(path: str) -> WordwiseEncoder:
    """One encoder for each worker process. Spark runs a worker for each core, so the
    tokenizer needs no threads of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = WordwiseEncoder(path)
    return _encoders[path]


def _shard(number: int, ids: list[int | None], parts: list[bytes], bits: int) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(parts), "<u4")
    matrix = WaveletMatrix.build(tokens, bits)
    row = {
        "shard": number, "n_tokens": len(tokens), "doc_ids": ids, "lengths": [len(p) // 4 for p in parts],
        "planes": [p.tobytes() for p in matrix.planes],
    }
    schema = pa.schema([
        ("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])
    return pa.RecordBatch.from_pylist([row], schema)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, keep_order: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write a token file at ``path``.

    Documents are dealt out by ranges of doc_id and sorted, so the shards in order of
    their number hold all documents in ascending doc_id order (null first; rows with
    equal ids by a hash of their text). A null text counts as empty: it keeps its
    closing id. Other columns are ignored. Memory holds one shard at a time.
    ``keep_order`` leaves the rows as they come, for documents that are already shuffled.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer), TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        parts: list[bytes] = []
        held = 0
        some = (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))
        for rows in some:
            texts = [text or "" for text in rows["text"].to_pylist()]
            for doc_id, encoded in zip(rows["doc_id"].to_pylist(), encoder.encode(texts)):
                ids.append(doc_id)
                parts.append(encoded + end)
                held += len(parts[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield _shard(number, ids, parts, encoder.bits)
                    ids, parts, held, number = [], [], 0, number + 1
        encoder.forget()
        if ids:
            yield _shard(number, ids, parts, encoder.bits)

    tie = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not keep_order:
        rows = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    rows.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it)
    and ids (little-endian unsigned 32-bit integers, closing id included)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                tokens = WaveletMatrix(shard["n_tokens"], shard["planes"]).tokens().astype("<u4").tobytes()
                ends = np.cumsum(shard["lengths"])
                starts = ends - shard["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(starts + shard["first"], pa.int64()),
                    pa.array([tokens[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    return shards.join(starts, "shard").mapInArrow(decode, "doc_id long, start long, ids binary")


def digest(documents: DataFrame) -> DataFrame:
    """Each document's place in a token file, its number of ids and a checksum of them."""
    return documents.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file, read it back, and describe each document there."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = fresh_folder(spark, "token_file")
    write_token_file(table(spark, folder, "documents"), path, tokenizer)
    return digest(read_token_file(spark, path))
