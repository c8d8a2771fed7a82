"""Text scores from a probabilistic suffix tree over words, beside a word-frequency baseline.

The states of the tree are contexts of up to ``DEPTH`` words.  They stay
partitioned: each block of texts sends its distinct word runs to the tasks
that add them up, and gets the corpus totals back.  Nothing of the model
passes through one task or the driver, and it grows with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import squeezed, unsqueezed
from fareflow.llm.store import read, shuffle_width, stored
from fareflow.llm.text import utf8, words
from fareflow.session import work_dir

# Most words of a context.
DEPTH = 2
# A context stays if it predicts the words after it better than its suffix does by this much (natural logarithm).
LEAST_GAIN = 2.0
# A context seen n times has about n ** VARIETY different words after it.
VARIETY = 0.75
HOLD_OUT = (7, 2)

BLOCK_WORDS = 1 << 20
# Gains travel as whole parts of this size, so that their sums don't depend on their order.
GRAIN = 16
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
REQUEST = "part int, block long, kind int, n int, keys binary, amounts binary"
ANSWER = "block long, kind int, part int, n int, totals binary, different long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(32))


class Texts:
    """Texts end to end as symbols: a start, the words' hashes, and an end."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, learned: np.ndarray):
        self.first = np.cumsum(sizes + 2) - sizes - 2
        last = self.first + sizes + 1
        self.symbols = np.empty(len(hashes) + 2 * len(sizes), np.uint64)
        inner = np.ones(len(self.symbols), bool)
        inner[self.first] = inner[last] = False
        self.symbols[inner] = hashes
        self.symbols[self.first], self.symbols[last] = START, END
        self.place = np.arange(len(self.symbols)) - np.repeat(self.first, sizes + 2)
        self.learned = np.repeat(learned, sizes + 2).astype(np.int64)

    def runs(self, length: int) -> np.ndarray:
        """A key for the ``length`` symbols up to each place.

        Longer runs have 56 bits: they are many, and travel.
        """
        key = self.symbols.copy()
        for back in range(1, length):
            key[back:] = mixed(key[back:]) + self.symbols[:-back]
        key = mixed(key)
        return key if length == 1 else key >> np.uint64(8) << np.uint64(8)


def study(texts: Texts, known: dict[int, np.ndarray], size: int, depth: int = DEPTH) -> tuple[list, np.ndarray, np.ndarray]:
    """What the tree says of ``texts``, and what has to be asked before it can say more.

    ``known`` has corpus totals for the distinct keys asked before: under
    ``length`` how often runs occur in the texts learned from, and under
    ``-length`` whether contexts stay.  ``size`` is the number of words
    learned from, with one for each different word and one for all others.

    Returns new questions (kind, sorted keys, own amounts), the count of each
    symbol, and its probability after the longest context that stays.
    """
    asked, counts, keys, learned = [], [], [], texts.learned
    for length in range(1, depth + 2):
        if length > 2 and len(counts) < length - 1:
            break
        where = texts.place >= length - 1
        if length > 2:
            # A run is as rare as its parts: one seen once is this one, and needs no question.
            where[1:] &= (counts[-1][:-1] > 1) & (counts[-1][1:] > learned[1:])
        keys.append(texts.runs(length))
        own, index = np.unique(keys[-1][where], return_inverse=True)
        if length in known:
            counts.append(learned.copy())
            counts[-1][where] = known[length][index]
        else:
            asked.append((length, own, np.bincount(index, learned[where], len(own)).astype(np.int64)))
    if not counts:
        return asked, learned, np.ones(len(learned))
    p = (counts[0] + 1) / size
    # The same for texts learned from, as if this very place had not been seen.
    unseen = (counts[0] - learned + 1) / (size - learned)
    best = p.copy()
    for length in range(1, len(counts)):
        at = np.flatnonzero((texts.place[1:] >= length) & (counts[length - 1][:-1] > 1)) + 1
        own, index = np.unique(keys[length - 1][at - 1], return_inverse=True)
        seen, after, mine = counts[length - 1][at - 1], counts[length][at], learned[at]
        rest = seen ** VARIETY
        p[at] = (after + rest * p[at]) / (seen + rest)
        if -length in known:
            stays = known[-length][index] > 0
            best[at[stays]] = p[at[stays]]
        rest = (seen - mine) ** VARIETY
        longer = (after - mine + rest * unseen[at]) / (seen - mine + rest)
        if -length not in known:
            gain = np.rint(GRAIN * np.log(longer / unseen[at])) * mine
            asked.append((-length, own, np.bincount(index, gain, len(own)).astype(np.int64)))
        unseen[at] = longer
    return asked, counts[0], best


def held_out(doc_id: Column) -> Column:
    """Documents that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HOLD_OUT[0] == HOLD_OUT[1], F.lit(False))


def text_blocks(docs: DataFrame, name: str) -> DataFrame:
    """Neighbouring documents as rows of about ``BLOCK_WORDS`` words, saved as table ``name`` in buckets by ``block``.

    ``different`` has the hashes of a block's words, and ``places`` the
    number of each word among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done = TaskContext.get().partitionId() << 32, 0
        rows: list[tuple] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids, learned, hashes = zip(*rows)
            different, places = np.unique(np.concatenate(hashes), return_inverse=True)
            steps = np.diff(different, prepend=np.zeros(1, np.uint64))
            return pa.RecordBatch.from_arrays(
                [pa.array([task + done]), pa.array([ids], pa.list_(pa.int64())), pa.array([learned], pa.list_(pa.bool_())),
                 pa.array([list(map(len, hashes))], pa.list_(pa.int64())), pa.array([len(different)], pa.int64()),
                 pa.array([squeezed(steps)], pa.binary()), pa.array([squeezed(places.astype("<u4"))], pa.binary())],
                ["block", "doc_ids", "learned", "sizes", "n", "different", "places"])

        for batch in batches:
            for doc, learned, text in zip(batch.column("doc_id").to_pylist(), batch.column("learned").to_pylist(),
                                          utf8(batch.column("text"))):
                found = words(text)
                rows.append((doc, learned, np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))))
                held += len(found) + 2
                if held >= BLOCK_WORDS:
                    yield block()
                    rows.clear()
                    held, done = 0, done + 1
        if rows:
            yield block()

    spark = docs.sparkSession
    schema = ("block long, doc_ids array<long>, learned array<boolean>, sizes array<long>, n long, "
              "different binary, places binary")
    (docs.select(F.col("doc_id").cast("long"), (~held_out(F.col("doc_id"))).alias("learned"), "text").mapInArrow(run, schema)
     .write.option("path", work_dir(spark, "text-blocks")).option("compression", "zstd")
     .bucketBy(shuffle_width(spark), "block").saveAsTable(name))
    return spark.table(name)


def with_answers(blocks: DataFrame, answers: DataFrame | None) -> DataFrame:
    """Blocks beside all answers that they have so far, in one row each."""
    if answers is None:
        return blocks.withColumn("answers", F.lit(None).cast("array<struct<kind:int,part:int,n:int,totals:binary>>"))
    own = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "part", "n", "totals")).alias("answers"))
    return blocks.join(own, "block", "left")


def opened(batch: pa.RecordBatch) -> Iterator[tuple[dict, Texts, dict[int, np.ndarray]]]:
    """Rows of ``with_answers`` with their texts and the totals by kind, in order of the keys asked."""
    for i in range(batch.num_rows):
        row = batch.slice(i, 1).to_pylist()[0]
        different = np.cumsum(unsqueezed(row["different"], row["n"], "<u8"), dtype=np.uint64)
        sizes = np.array(row["sizes"], np.int64)
        texts = Texts(different[unsqueezed(row["places"], int(sizes.sum()), "<u4")], sizes, np.array(row["learned"], bool))
        known: dict[int, list] = {}
        for a in sorted(row["answers"] or [], key=lambda a: (a["kind"], a["part"])):
            known.setdefault(a["kind"], []).append(unsqueezed(a["totals"], a["n"], "<i8"))
        yield row, texts, {kind: np.concatenate(parts) for kind, parts in known.items()}


def totals(blocks: DataFrame, answers: DataFrame | None, size: int) -> DataFrame:
    """Answers to the blocks' next questions, each from the task that has all amounts of its keys.

    A block asks for a key once, however often it occurs, so the most
    frequent run sends one number a block.
    """
    width = shuffle_width(blocks.sparkSession)
    parts = 2 * width

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts, known in opened(batch):
                for kind, keys, amounts in study(texts, known, size)[0]:
                    # Parts are ranges of keys, so a block's answers stand in the order of its questions.
                    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    cuts = np.searchsorted(part, np.arange(parts + 1))
                    # Small numbers of either sign take few bytes.
                    amounts = amounts << 1 ^ amounts >> 63
                    out = [(p, row["block"], kind, b - a, squeezed(np.diff(keys[a:b], prepend=np.zeros(1, np.uint64))),
                            squeezed(amounts[a:b])) for p, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if b > a]
                    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                         ["part", "block", "kind", "n", "keys", "amounts"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (part, kind), group in groupby(rows, lambda r: (r["part"], r["kind"])):
            askers, keys, amounts = [], [], []
            for r in group:
                askers.append((r["block"], r["n"]))
                keys.append(np.cumsum(unsqueezed(r["keys"], r["n"], "<u8"), dtype=np.uint64))
                amounts.append(unsqueezed(r["amounts"], r["n"], "<i8"))
            own, index = np.unique(np.concatenate(keys), return_inverse=True)
            signed = np.concatenate(amounts)
            signed = signed >> 1 ^ -(signed & 1)
            # Sums stay exact in doubles up to 2^53.
            total = np.bincount(index, signed, len(own)).astype(np.int64)
            if kind < 0:
                total = (total >= LEAST_GAIN * GRAIN).astype(np.int64)
            found, at = total[index], 0
            different = int((total > 0).sum())
            for block, n in askers:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([kind], pa.int32()), pa.array([part], pa.int32()), pa.array([n], pa.int32()),
                     pa.array([squeezed(found[at:at + n])], pa.binary()), pa.array([different])],
                    ["block", "kind", "part", "n", "totals", "different"])
                at, different = at + n, 0

    return (with_answers(blocks, answers).mapInArrow(ask, REQUEST).repartition(width, "part")
            .sortWithinPartitions("part", "kind").mapInArrow(answer, ANSWER))


def text_scores(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``docs``, learned from those that are not held out.

    ``score`` is the suffix tree's log10 probability of the text's words and
    its end.  ``base_score`` is that under add-one word frequencies, which are
    also the root of the tree.  ``n_tokens`` and ``n_known`` count words and
    one end; ``train_tokens`` is the size of the training part.

    A context stays in the tree if the words after it are likelier than after
    its suffix, each judged without its own occurrence; what was seen once
    never does.  The suffixes of a context that stays smooth it.  The least
    gain is the same for every size of corpus.

    Words count by 64-bit hashes.  Null and empty texts have the end alone.
    Rows with a null id count as training rows.  Repeated rows each get their
    scores.
    """
    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    blocks = text_blocks(docs, name)
    train = F.filter(F.arrays_zip("learned", "sizes"), lambda d: d["learned"])
    n_words, ends = blocks.select(F.aggregate(train, F.lit(0).cast("long"), lambda a, d: a + d["sizes"]).alias("words"),
                                  F.size(train).alias("ends")).agg(F.sum("words"), F.sum("ends")).first()
    total = (n_words or 0) + (ends or 0)
    answers = stored(totals(blocks, None, 1), "run-totals")
    # Starts are no words.
    different = (answers.filter("kind = 1").agg(F.sum("different")).first()[0] or 0) - bool(ends)
    size = total + different + 1
    for _ in range(DEPTH):
        answers = answers.unionByName(stored(totals(blocks, answers, size), "run-totals"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts, known in opened(batch):
                _, counts, p = study(texts, known, size)
                word = texts.place > 0

                def summed(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(np.where(word, values, 0), texts.first)

                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([not x for x in row["learned"]]),
                     pa.array(np.array(row["sizes"], np.int64) + 1), pa.array(summed((counts > 0).astype(np.int64))),
                     pa.array(summed(np.log10((counts + 1) / size))), pa.array(summed(np.log10(p)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    found = stored(with_answers(blocks, answers).mapInArrow(score, SCORES), "text-scores")
    # Takes the name out of the catalog; the files stay in the checkpoint folder.
    spark.sql(f"DROP TABLE {name}")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return text_scores(read(spark, folder, "documents"))
