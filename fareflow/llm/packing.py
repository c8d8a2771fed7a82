"""Packing of tokenised documents into sequences of fixed length, best two fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.store import read, shuffle_width, stored
from fareflow.llm.text import utf8

MAX_TOKENS = 2048
SEPARATOR_ID = 0
# A worker holds up to twice as many: those in use, and the earlier ones.
CACHED_WORDS = 300_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by white-space word.

    The tokenizer drops white space and never merges across it, so the ids of
    a text are those of its words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        # Words in use move on when the table is full; the others go.
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        found = self.earlier.get(word)
        if found is None:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        self[word] = found
        return found

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = MAX_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids of every document, ended by a separator id.

    Only longer documents are cut; all their pieces but the last are full.
    Null text counts as empty and gives one piece with the separator alone.
    ``with_ids`` adds the ids as little-endian unsigned 32-bit numbers.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(path)
        for batch in batches:
            rows: list[list] = [[] for _ in range(6)]
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids = ids_of.of(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    own = ids[at:at + 4 * max_tokens]
                    # Ids that nobody asked for aren't held until the batch ends.
                    for column, value in zip(rows, (doc, piece, at // 4, len(own) // 4, zlib.crc32(own),
                                                    own if with_ids else None)):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(x, k) for x, k in zip(rows, kinds)][:5 + with_ids]
            yield pa.RecordBatch.from_arrays(
                arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays)])

    schema = PIECES + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def best_two_fit(counts: dict[int, int], size: int = MAX_TOKENS) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fill a sequence, each with how many sequences use it.

    A sequence takes the longest unpacked document, then again and again the
    longest one that fits.  Then two unpacked documents replace its smallest
    one if together they fit the gap more tightly.  Equal sequences are made
    at once, so the work depends on the number of lengths, not of documents.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while len(free := np.flatnonzero(left)):
        used: dict[int, int] = {}
        taken = []
        gap = size

        def fits(room: int) -> int:
            for length in free[:np.searchsorted(free, room, "right")][::-1]:
                if left[length] > used.get(int(length), 0):
                    return int(length)
            return 0

        while length := fits(gap):
            taken.append(length)
            used[length] = used.get(length, 0) + 1
            gap -= length
        if gap and len(taken) > 1:
            least = taken[-1]
            open_now = np.array([x for x in free[free < least + gap] if left[x] > used.get(int(x), 0)], np.int64)
            if len(open_now):
                other = np.searchsorted(open_now, least + gap - open_now, "right") - 1
                twice = (other == np.arange(len(open_now))) & (
                    left[open_now] - [used.get(int(x), 0) for x in open_now] < 2)
                other = other - twice
                total = np.where(other >= 0, open_now + open_now[other], 0)
                best = int(total.argmax())
                if total[best] > least:
                    taken[-1:] = [int(open_now[best]), int(open_now[other[best]])]
        lengths, times = np.unique(taken, return_counts=True)
        n = int((left[lengths] // times).min())
        left[lengths] -= n * times
        plan.append((taken, n))
    return plan


def pack(pieces: DataFrame, size: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the method finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``).  Only
    the histogram of lengths, at most ``size`` rows, reaches the driver; it
    plans how many sequences take which lengths.  Pieces of a length are
    numbered in hash buckets, so a very common length spreads over tasks, and
    a piece's number decides its place.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    by_bucket = pieces.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_width(spark))))
    counts = by_bucket.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for taken, n in best_two_fit(histogram, size):
        offset = 0
        for length in taken:
            slots.append((length, used[length], used[length] + n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    places = spark.createDataFrame(
        slots, "length long, first long, last long, first_sequence long, offset long")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    numbered = (by_bucket.withColumn("number", number)
                .join(counts.select("length", "bucket", before.alias("before")), ["length", "bucket"])
                .withColumn("number", F.col("number") - 1 + F.col("before")))
    # At most a few places for each of the `size` lengths: small whatever the data.
    here = F.broadcast(places.withColumnRenamed("length", "slot_length"))
    inside = ((numbered["length"] == here["slot_length"]) & (numbered["number"] >= here["first"])
              & (numbered["number"] < here["last"]))
    return numbered.join(here, inside).select(
        *pieces.columns, (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, size: int = MAX_TOKENS) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens`` and its ``members`` in order.

    A member names the document, and which of its ids (``start``, ``length``)
    stand at which ``offset``.  Null and empty texts are a separator alone,
    repeated rows are packed each, and an empty table gives no sequences.
    """
    pieces = stored(token_pieces(docs, tokenizer, size), "pieces")
    member = F.struct("offset", "doc_id", "piece", "start", "length")
    return (pack(pieces, size).groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(member)).alias("members"))
            .withColumn("doc_ids", F.col("members.doc_id")))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2048 tokens."""
    return pack(stored(token_pieces(read(spark, folder, "documents")), "pieces"))
