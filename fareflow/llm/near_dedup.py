"""Near-duplicate documents by SimHash, found with an inverted index over fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.components import components
from fareflow.llm.store import read, shuffle_width, stored
from fareflow.llm.text import utf8, words

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Three differing bits touch at most 3 of the 8 bytes, so linked fingerprints
# share at least 5 positional bytes.  Any 5 of 8 positions hold 3 positions of
# the first or of the last four; those 8 triples are the keys of the index.
POSTING_KEYS = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
SHORT_LIST = 32
BLOCK = 2048


def simhash(tokens: list[bytes], width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over ``width``-word shingles, repeats included.

    Fewer words than ``width`` form one shingle; no words give zero.
    """
    if not tokens:
        return 0
    width = min(width, len(tokens))
    text = b" ".join(tokens)
    length = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    end = np.cumsum(length)
    start = end - length
    digest = xxhash.xxh64_digest
    set_bits = np.zeros(64, np.int64)
    spans = list(zip(start[:len(start) - width + 1].tolist(), (end[width - 1:] - 1).tolist()))
    for at in range(0, len(spans), 1 << 16):
        part = b"".join([digest(text[i:j], HASH_SEED) for i, j in spans[at:at + (1 << 16)]])
        bits = np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the SimHash as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(words(t), width) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _shared_bytes(x: np.ndarray) -> np.ndarray:
    """Positions (of 8) where two fingerprints agree, given their xor."""
    return (np.ascontiguousarray(x).view(np.uint8).reshape(*x.shape, 8) == 0).sum(axis=-1)


def _linked(x: np.ndarray, max_bits: int) -> np.ndarray:
    """Count filter on shared positional bytes, then the bit distance."""
    near = _shared_bytes(x) >= 8 - max_bits
    near[near] = np.bitwise_count(x[near]) <= max_bits
    return near


def _forest(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all links within a long list.

    Every fingerprint takes the smallest label around it until none changes;
    a change is a link, so a list of n gives O(n) links, never all pairs.
    """
    label = np.arange(len(fps))
    left, right = [], []
    changed = True
    while changed:
        changed = False
        for at in range(0, len(fps), BLOCK):
            mine = fps[at:at + BLOCK]
            best = label[at:at + BLOCK].copy()
            via = np.arange(at, at + len(mine))
            for other in range(0, len(fps), BLOCK):
                x = mine[:, None] ^ fps[None, other:other + BLOCK]
                around = np.where(np.bitwise_count(x) <= max_bits, label[None, other:other + BLOCK], len(fps))
                j = around.argmin(axis=1)
                value = around[np.arange(len(mine)), j]
                better = value < best
                best[better], via[better] = value[better], j[better] + other
            moved = np.flatnonzero(best < label[at:at + BLOCK])
            if len(moved):
                changed = True
                left.append(fps[at + moved])
                right.append(fps[via[moved]])
                label[at + moved] = best[moved]
    return (np.concatenate(left), np.concatenate(right)) if left else (fps[:0], fps[:0])


def posting_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints (uint64) that stand in the same posting list."""
    order = np.lexsort((fps, keys))
    keys, fps = keys[order], fps[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    size = np.diff(np.r_[first, len(keys)])
    long = np.repeat(size > SHORT_LIST, size)
    left, right = [fps[:0]], [fps[:0]]
    for lag in range(1, SHORT_LIST):
        at = np.flatnonzero((keys[lag:] == keys[:-lag]) & ~long[lag:])
        if not len(at):
            break
        at = at[_linked(fps[at] ^ fps[at + lag], max_bits)]
        left.append(fps[at])
        right.append(fps[at + lag])
    for i in np.flatnonzero(size > SHORT_LIST):
        a, b = _forest(fps[first[i]:first[i] + size[i]], max_bits)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``fp`` within ``max_bits`` (3 or fewer) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    masks = [sum(0xFF << (8 * p) for p in c) for c in POSTING_KEYS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column("key").to_numpy(), b.column("fp").to_numpy()) for b in batches]
        if got:
            keys, fps = (np.concatenate(x) for x in zip(*got))
            a, b = posting_links(keys, fps.astype(np.int64).view(np.uint64), max_bits)
            for at in range(0, len(a), 1 << 18):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[at:at + (1 << 18)].view(np.int64)) for x in (a, b)], ["a", "b"])

    n = shuffle_width(distinct.sparkSession)
    return postings.repartition(n, "key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints link at ``max_bits`` or fewer differing bits;
    ``component_id`` is the smallest id reachable over links.  Equal
    fingerprints become one node first, so exact copies cost one row however
    many there are.  Documents without words share fingerprint zero.  Null
    ids are ignored as component ids; a component of null ids only has none.
    Repeated rows each get a row.  Other columns are ignored.
    """
    rows = stored(fingerprints(docs, width), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = components(fingerprint_links(distinct.select("fp"), max_bits))
    root = F.coalesce("root", "fp")
    nodes = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", root.alias("root"))
    groups = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = nodes.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows without an id stay, as nothing names them.
    """
    keep = near_duplicates(docs, width, max_bits).select(F.col("component_id").alias("__keep")).distinct()
    return (docs.join(keep, docs["doc_id"] == keep["__keep"], "left_semi")
            .unionByName(docs.filter("doc_id is null")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among ``documents``."""
    return near_duplicates(read(spark, folder, "documents"))
