"""Byte-level BPE over a corpus: each distinct word is encoded once, ids return to their places."""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import squeezed, unsqueezed
from fareflow.llm.store import read, shuffle_width
from fareflow.llm.text import utf8
from fareflow.session import work_dir

# Splits a text in words, each of which is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""
BLOCK_BYTES = 16 << 20


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_bytes(path: str) -> dict[int, bytes]:
    """Bytes of each token id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def word_splitter() -> Callable[[str], list[str]]:
    """Cuts a text into the words of ``PATTERN``.

    Python's own engine takes half the time of ``regex`` once the character
    classes are spelt out.  It is only quick for characters of up to 16 bits,
    so texts with others (emoji, rare scripts) go to ``regex``.
    """
    import regex

    characters = "".join(chr(c) for c in range(1 << 16) if not 0xD800 <= c < 0xE000)
    spelt = PATTERN
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        runs = regex.findall(f"{kind}+", characters)
        spelt = spelt.replace(kind, "".join(f"{run[0]}-{run[-1]}" for run in runs))
    short, full = re.compile(spelt).findall, regex.compile(PATTERN).findall

    def split(text: str) -> list[str]:
        return (short if len(text.encode("utf-16-le")) == 2 * len(text) else full)(text)

    return split


class Positions(dict):
    """Number of each distinct word, in order of first use."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def packed(numbers: np.ndarray) -> bytes:
    return squeezed(numbers.astype("<u4"))


def unpacked(data: bytes, n: int) -> np.ndarray:
    return unsqueezed(data, n, "<u4")


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents as places of words: a row for each block of neighbouring documents.

    ``doc_ids`` and ``sizes`` (words of each), ``places`` (the words' numbers,
    in order) and ``words`` (each distinct word once).  The table is stored in
    buckets by ``block``, so that ids can join it without moving it again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter()
        task = TaskContext.get().partitionId() << 32
        done = 0

        def block() -> pa.RecordBatch:
            numbers = np.concatenate([np.zeros(0, np.uint32), *places])
            return pa.RecordBatch.from_arrays(
                [pa.array([task + done]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([packed(numbers)], pa.binary()), pa.array([list(known)], pa.list_(pa.string()))],
                ["block", "doc_ids", "sizes", "places", "words"])

        known, ids, sizes, places, held = Positions(), [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                words = split(text.decode())
                ids.append(doc)
                sizes.append(len(words))
                places.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                held += len(text)
                if held >= BLOCK_BYTES:
                    yield block()
                    known, ids, sizes, places, held = Positions(), [], [], [], 0
                    done += 1
        if ids:
            yield block()

    spark = docs.sparkSession
    name = f"word_blocks_{uuid.uuid4().hex}"
    schema = "block long, doc_ids array<long>, sizes array<long>, places binary, words array<string>"
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
     .write.option("path", work_dir(spark, "word-blocks")).option("compression", "zstd")
     .bucketBy(shuffle_width(spark), "block").saveAsTable(name))
    return spark.table(name)


def encoded_words(blocks: DataFrame, ranks: str) -> DataFrame:
    """Ids for the words of each block; every distinct word is encoded in one task, once.

    ``at`` numbers words of ``block``; ``sizes`` and ``ids`` are theirs.  A
    block asks for a word once, however often it occurs.
    """
    parts = shuffle_width(blocks.sparkSession)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch.column("words")[row].values
                part = np.fromiter((zlib.crc32(w) for w in utf8(words)), np.int64, len(words)) % parts
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(cuts)):
                    at = order[cuts[p]:cuts[p + 1]]
                    own = words.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p], pa.int32()), batch.column("block").slice(row, 1),
                         pa.array([packed(at)], pa.binary()),
                         pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)],
                        ["part", "block", "at", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        codec = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                  mergeable_ranks={t: i for i, t in token_bytes(ranks).items()})
        known: dict[str, list[int]] = {}
        for batch in batches:
            for row in batch.select(["block", "at", "words"]).to_pylist():
                found = []
                for word in row["words"]:
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = codec.encode_ordinary(word)
                    found.append(ids)
                sizes = np.fromiter(map(len, found), np.uint32, len(found))
                ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), pa.array([len(found)]), pa.array([len(ids)]),
                     *[pa.array([x], pa.binary()) for x in (row["at"], packed(sizes), packed(ids))]],
                    ["block", "n", "n_ids", "at", "sizes", "ids"])

    return (blocks.select("block", "words").mapInArrow(ask, "part int, block long, at binary, words array<string>")
            .repartition(parts, "part")
            .mapInArrow(encode, "block long, n long, n_ids long, at binary, sizes binary, ids binary"))


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row, without special tokens.

    Null and empty texts have no ids.  Repeated rows and rows without an id
    each get a row.  Other columns are ignored.
    """
    blocks = word_blocks(docs)
    answers = (encoded_words(blocks, ranks or default_ranks()).groupBy("block")
               .agg(F.collect_list(F.struct("n", "n_ids", "at", "sizes", "ids")).alias("answers")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
                at, sizes, ids = (np.concatenate([np.zeros(0, np.uint32), *x]) for x in zip(*[
                    (unpacked(a["at"], a["n"]), unpacked(a["sizes"], a["n"]), unpacked(a["ids"], a["n_ids"]))
                    for a in block["answers"] or []])) if block["answers"] else (np.zeros(0, np.uint32),) * 3
                start, size = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
                start[at], size[at] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
                words = np.array(block["sizes"], np.int64)
                places = unpacked(block["places"], int(words.sum()))
                first = np.r_[0, np.cumsum(words)]
                # A few documents at a time, so that their ids stay small in memory.
                step = 500
                for d in range(0, len(words), step):
                    stop = min(d + step, len(words))
                    own = places[first[d]:first[stop]]
                    length = size[own]
                    ends = np.cumsum(length)
                    take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[own] - ends + length, length)
                    bounds = np.r_[0, ends][first[d:stop + 1] - first[d]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block["doc_ids"][d:stop], pa.int64()),
                         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[take].astype(np.int32)))],
                        ["doc_id", "ids"])

    return (blocks.select("block", "doc_ids", "sizes", "places").join(answers, "block", "left")
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``data``, the bytes that the ids stand for.

    Ids look up the token-byte table, which has one row for each token of the
    vocabulary and so the same small size for any corpus.
    """
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(path)
        table = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            # All tokens' bytes end to end; a document's are those between its first and last token.
            tokens = table.take(ids.flatten())
            ends = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset:tokens.offset + len(tokens) + 1]
            bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            data = pa.Array.from_buffers(pa.large_binary(), len(ids), [
                None, pa.py_buffer(np.ascontiguousarray(ends[bounds])), tokens.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, data.cast(pa.binary())], [*batch.schema.names, "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded and decoded again."""
    text = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_documents(encode_documents(read(spark, folder, "documents"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(text, 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
