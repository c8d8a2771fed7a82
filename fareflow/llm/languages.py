"""Language of texts from unigram models over word pieces, summed over all segmentations."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.byte_pairs import Positions, token_bytes
from fareflow.llm.store import read

# Longest piece, in bytes, so that a piece is one 64-bit number.
PIECE = 8
# Longer words are cut; pieces don't reach over the cut.
WORD = 32
# Bytes of text read at once, and distinct words that a task remembers.
TEXT_SLICE = 4 << 20
TABLE_WORDS = 500_000
# Numbers held at once for each array of the forward algorithm.
CELLS = 2 << 20
ROUNDS = 1
# Share of probability that all pieces have alike.
FLOOR = 1e-3
UNKNOWN = "und"
# Runs of letters and numerals such as "x²"; those without a letter are dropped later.
WORDS = re.compile(r"[^\W\d_]+")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Pieces:
    """The vocabulary's pieces of up to ``PIECE`` bytes, found by length and value.

    Every single byte is a piece, so each word has a segmentation.
    """

    def __init__(self, path: str):
        tokens = sorted({t for t in token_bytes(path).values() if len(t) <= PIECE} | {bytes([b]) for b in range(256)})
        self.size = len(tokens)
        self.keys, self.numbers = [], []
        for length in range(1, PIECE + 1):
            own = [(int.from_bytes(t), i) for i, t in enumerate(tokens) if len(t) == length]
            self.keys.append(np.array([k for k, _ in own] or [0], np.uint64))
            self.numbers.append(np.array([i for _, i in own] or [self.size], np.int32))

    def in_words(self, words: list[bytes]) -> list[np.ndarray]:
        """For every byte of the words: the piece of each length that ends there, or ``size``.

        ``words`` go from long to short; item t covers those with more than t bytes.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.zeros((len(words), sizes.max(initial=0)), np.uint64)
        text[np.arange(text.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        recent, found = np.zeros(len(words), np.uint64), []
        for t, n in enumerate(np.searchsorted(-sizes, -np.arange(1, text.shape[1] + 1), "right")):
            recent = recent[:n] << np.uint64(8) | text[:n, t]
            here = np.full((min(t + 1, PIECE), n), self.size, np.int32)
            for k, own in enumerate(here):
                key = recent & np.uint64((1 << 8 * (k + 1)) - 1)
                at = np.minimum(np.searchsorted(self.keys[k], key), len(self.keys[k]) - 1)
                own[:] = np.where(self.keys[k][at] == key, self.numbers[k][at], self.size)
            found.append(here)
        return found


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def forward(ends: list[np.ndarray], words: int, model: np.ndarray) -> list[np.ndarray]:
    """Probability of the first t bytes of each word by model column, summed over all segmentations.

    ``ends`` is from ``Pieces.in_words``.  Probabilities stay above 1e-300, as
    words have ``WORD`` bytes at most and no piece is rarer than ``FLOOR`` allows.
    """
    sums = [np.ones((words, model.shape[1]))]
    for own in ends:
        sums.append(sum(model[piece] * sums[-1 - k][:own.shape[1]] for k, piece in enumerate(own)))
    return sums


class WordTable:
    """Distinct lower-case words of the texts of a task, numbered; a full table is used up and begun anew."""

    def __init__(self):
        self.known, self.lettered = Positions(), np.zeros(0, bool)

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every use of a word in ``texts``: the text's place and the word's number."""
        words = [WORDS.findall(t.lower()) for t in texts]
        text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, words), np.int64, len(words)))
        used = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, len(text))
        self.lettered = np.r_[self.lettered, np.fromiter(
            (w.isalpha() or any(map(str.isalpha, w)) for w in islice(self.known, len(self.lettered), None)), bool)]
        keep = self.lettered[used]
        return text[keep], used[keep]

    def full(self) -> bool:
        return len(self.known) >= TABLE_WORDS


def word_parts(words: Iterable[str], columns: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Words in parts of ``WORD`` bytes at most, from long to short, some at a time, each with its word's number."""
    parts = []
    for i, word in enumerate(words):
        # The blank marks the word's start, as in the vocabulary.
        data = b" " + word.encode("utf-8", "replace")
        parts += [(i, data[at:at + WORD]) for at in range(0, len(data), WORD)]
    step = max(1, CELLS // (WORD * max(columns, 1)))
    for at in range(0, len(parts), step):
        own = sorted(parts[at:at + step], key=lambda p: -len(p[1]))
        yield np.array([i for i, _ in own]), [data for _, data in own]


def word_scores(words: Iterable[str], n: int, pieces: Pieces, model: np.ndarray) -> np.ndarray:
    """Log-probability of each of ``n`` words by model column, over all its segmentations."""
    score = np.zeros((n, model.shape[1]))
    for owner, parts in word_parts(words, model.shape[1]):
        sums = forward(pieces.in_words(parts), len(parts), model)
        for t, own in enumerate(sums):
            # Parts of exactly t bytes stand behind the longer ones.
            longer = len(sums[t + 1]) if t + 1 < len(sums) else 0
            np.add.at(score, owner[longer:len(own)], np.log(own[longer:]))
    return score


def expected_pieces(words: Iterable[str], uses: np.ndarray, pieces: Pieces, model: np.ndarray) -> np.ndarray:
    """How often each piece is expected by model column, over all segmentations of words used ``uses`` times.

    Goes back from the words' ends: ``rest[t]`` is the probability of what
    follows byte t, complete once all pieces that start there were met.
    """
    columns = model.shape[1]
    count = np.zeros((columns, pieces.size + 1))
    for owner, parts in word_parts(words, columns):
        ends = pieces.in_words(parts)
        sums = forward(ends, len(parts), model)
        rest = [np.zeros_like(own) for own in sums]
        for t in range(len(ends), 0, -1):
            longer = len(sums[t + 1]) if t < len(ends) else 0
            # At its end a part has nothing left; its uses are shared out from there.
            rest[t][longer:] = uses[owner[longer:len(sums[t])]] / sums[t][longer:]
            for k, piece in enumerate(ends[t - 1]):
                share = model[piece] * rest[t]
                rest[t - 1 - k][:len(piece)] += share
                share *= sums[t - 1 - k][:len(piece)]
                for c in range(columns):
                    count[c] += np.bincount(piece, share[:, c], pieces.size + 1)
    return count[:, :-1]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each has about ``TEXT_SLICE`` bytes of text, and one text at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(size // TEXT_SLICE, prepend=0)) if len(size) else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, pieces: str, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log shares of the texts, and piece probabilities (pieces x languages).

    Expectation-maximisation from equal probabilities: each round counts, over
    all segmentations of all of ``docs``' words, how often a piece is expected
    in each language.  A task sends one number for each piece and language
    that it met; the sums are as large as the vocabulary, whatever the input.
    ``lang`` may hold hundreds of values, not a free text.
    """
    docs = docs.filter("text is not null and lang is not null").select("lang", "text")
    counts = dict(docs.groupBy("lang").count().collect())
    names = sorted(counts)
    share = np.log(np.array([counts[x] for x in names], np.float64) / max(sum(counts.values()), 1))
    size, at = pieces_of(pieces).size, {x: i for i, x in enumerate(names)}
    model = np.vstack([np.full((size, len(names)), 1 / size), np.zeros((1, len(names)))])

    for _ in range(rounds if names else 0):
        def run(batches: Iterator[pa.RecordBatch], model: np.ndarray = model) -> Iterator[pa.RecordBatch]:
            total, words, k = np.zeros((len(names), size)), WordTable(), len(names)
            uses = np.zeros((0, k), np.int64)
            for batch in slices(batches):
                language = np.fromiter(map(at.__getitem__, batch.column("lang").to_pylist()), np.int64, batch.num_rows)
                text, used = words.read(batch.column("text").to_pylist())
                more = np.bincount(used * k + language[text], minlength=len(words.known) * k).reshape(-1, k)
                more[:len(uses)] += uses
                uses = more
                if words.full():
                    total += expected_pieces(words.known, uses, pieces_of(pieces), model)
                    words, uses = WordTable(), np.zeros((0, k), np.int64)
            total += expected_pieces(words.known, uses, pieces_of(pieces), model)
            lang, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(piece), pa.array(total[lang, piece])],
                                             ["lang", "piece", "uses"])

        total = np.full((size, len(names)), 1e-9)
        for lang, piece, uses in (docs.mapInArrow(run, "lang long, piece long, uses double")
                                  .groupBy("lang", "piece").agg(F.sum("uses")).collect()):
            total[piece, lang] += uses
        model = np.vstack([(1 - FLOOR) * total / total.sum(axis=0) + FLOOR / size, np.zeros((1, len(names)))])
    return names, share, model


def predicted_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], pieces: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's probability) of every row.

    A text without a letter, a null text, and any text if no language was
    learned get ``und`` and score 0.  Ties go to the first name in order.
    Repeated rows and rows without an id each get a row; other columns are
    ignored.
    """
    names, share, table = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*names, UNKNOWN], object)
        words, known = WordTable(), np.zeros((0, len(names)))
        for batch in slices(batches):
            text, used = words.read([t or "" for t in batch.column("text").to_pylist()])
            best, score = np.full(batch.num_rows, len(names)), np.zeros(batch.num_rows)
            some = np.unique(text)
            if names and len(some):
                new = word_scores(islice(words.known, len(known), None), len(words.known) - len(known),
                                  pieces_of(pieces), table)
                known = np.concatenate([known, new])
                log_p = np.stack([np.bincount(text, c[used], batch.num_rows) for c in known.T], axis=1)[some] + share
                best[some] = log_p.argmax(axis=1)
                score[some] = 1 / np.exp(log_p - log_p.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(labels[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
            if words.full():
                words, known = WordTable(), np.zeros((0, len(names)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all ``documents``, learned from three quarters of them."""
    docs, pieces = read(spark, folder, "documents"), default_pieces()
    model = train(docs.filter(~held_out(F.col("doc_id"))), pieces)
    return predicted_languages(docs, model, pieces).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
