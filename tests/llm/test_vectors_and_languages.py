"""Clustering, hard negatives and language prediction against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import centroids, hard_negatives, languages, vectors
from fareflow.llm.store import stored

VECTORS = "vec_id long, embedding array<float>, label int, v string, cluster string"


def rows_with_ties(n: int, width: int, seed: int) -> list[tuple]:
    """Vectors of which a third are one and the same, and some repeat others."""
    rng = np.random.default_rng(seed)
    v = rng.normal(0, 0.2, (n, width)).round(2)
    v[rng.random(n) < 0.33] = v[0]
    v[5:9] = v[10:14]
    return [(i, x.tolist(), int(rng.integers(0, 4)), "clash", "clash") for i, x in enumerate(v)]


ODD = [(9001, None, 1, "clash", ""), (9002, [], 1, None, ""), (9003, [1.0, None] * 8, 2, "", None),
       (9004, [float("nan")] * 16, 2, "", ""), (9005, [float("inf")] * 16, 0, "", ""), (9006, [0.1] * 16, None, "", ""),
       (9007, [0.5] * 5, 0, "", "")]


def whole(rows: list[tuple], scale: int, width: int) -> dict[int, list[int]]:
    return {r[0]: [math.floor(scale * float(np.float32(x))) for x in r[1]] for r in rows
            if r[1] is not None and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])}


def lloyd(points: dict[int, list[int]], k: int, rounds: int, seed: int):
    keys = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    middle = [points[i] for i in keys]

    def place():
        away = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in middle] for i, p in points.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in away.items()}

    for _ in range(rounds):
        at = place()
        for c in range(k):
            own = [points[i] for i in points if at[i][0] == c]
            if own:
                middle[c] = [sum(x) // len(own) for x in zip(*own)]
    return place(), middle


def test_clusters_equal_plain_lloyd(spark):
    rows = rows_with_ties(300, 16, 1) + ODD
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    # Shards of 5 columns: the last one is narrower.
    found = centroids.cluster_vectors(vectors.whole_components(table.drop("v"), 256), 16, k=12, rounds=3, seed=4, columns=5)
    at, middle = lloyd(whole(rows, 256, 16), 12, 3, 4)
    got = {r.vec_id: r for r in found.collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == at
    total = sum(d for _, d in at.values())
    for r in got.values():
        assert r.inertia == total and r.cluster_inertia == sum(d for c, d in at.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()
    none = spark.createDataFrame([], VECTORS).drop("v")
    assert centroids.cluster_vectors(vectors.whole_components(none, 256), 16, 12, 3).count() == 0


def test_large_products_are_exact():
    a = np.array([[vectors.LARGEST, -vectors.LARGEST + 1, 3]])
    assert vectors.products(a, a)[0, 0] == sum(int(x) ** 2 for x in a[0])


def plain_negatives(rows: dict[int, tuple], anchors: list[int], positives: int, negatives: int):
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(rows[a][1], v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:positives]:
            fit = [i for i in order if rows[i][0] != rows[a][0]
                   and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:negatives]
            yield from ((a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit, 1))


@pytest.mark.parametrize("step", [16, 1024])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, step):
    rows = rows_with_ties(400, 16, 2)
    monkeypatch.setattr(hard_negatives, "STEP", step)
    table = vectors.whole_components(spark.createDataFrame(rows + ODD, VECTORS).drop("v").repartition(4), 256)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 7 == 0)
    plain = {i: (r[2], v) for r in rows for i, v in whole([r], 256, 16).items()}
    # Short vectors count as filled up with zeros.
    plain |= {9002: (1, []), 9007: (0, [128] * 5)}
    want = set(plain_negatives(plain, [i for i in plain if i % 7 == 0], 5, 3))
    got = found.collect()
    assert len(want) > 100 and {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_copies_of_anchor_clusters_stay_off_the_driver(spark):
    """Each slot gets all clusters, so a broadcast would hold many times the anchors."""
    none, whole_range = F.array().cast("array<long>"), F.array(F.lit(0).cast("long"))
    rows = spark.range(40).select(F.col("id").alias("vec_id"), (F.col("id") % 2).alias("label"), F.array("id").alias("v"))
    lists = hard_negatives.blocks(rows.withColumns({"low": none, "high": none}), 1, 0, 8).withColumn("slot", F.lit(0))
    clusters = hard_negatives.blocks(rows.limit(4).withColumns({"low": whole_range, "high": whole_range}), 1, 1, 4)
    found = hard_negatives.best_in_ranges(stored(clusters, "clusters"), stored(lists, "lists"), 1, 1, True, 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_lists_are_left_early():
    """Most of a list of mixed directions is never scored."""
    rng = np.random.default_rng(3)
    rows = {"v": rng.integers(-99, 99, (20_000, 3)), "ids": np.arange(20_000), "labels": np.zeros(20_000, np.int64)}
    u = np.array([[900, 10, 5], [905, 9, 0]])
    anchors = {"v": u, "ids": np.array([-1, -2]), "labels": np.zeros(2, np.int64),
               "low": np.full((2, 1), -hard_negatives.FAR), "high": np.full((2, 1), hard_negatives.FAR)}
    seen = []
    plain = hard_negatives.products
    try:
        hard_negatives.products = lambda a, b: seen.append(len(b)) or plain(a, b)
        owner, ids, score = hard_negatives.walk(anchors, rows, True, 5)
    finally:
        hard_negatives.products = plain
    want = [sorted(range(20_000), key=lambda i: (-int(x @ rows["v"][i]), i))[:5] for x in u]
    assert ids.reshape(2, 5).tolist() == want and sum(seen) < 10_000


def segmentations(word: bytes, pieces: set[bytes]):
    if not word:
        yield []
    for n in range(1, languages.PIECE + 1):
        if n <= len(word) and word[:n] in pieces:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:], pieces))


def test_word_scores_sum_all_segmentations():
    path = languages.default_pieces()
    known = languages.pieces_of(path)
    tokens = sorted({t for t in languages.token_bytes(path).values() if len(t) <= languages.PIECE}
                    | {bytes([b]) for b in range(256)})
    rng = np.random.default_rng(0)
    model = rng.random((len(tokens), 2)) / len(tokens)
    number = {t: i for i, t in enumerate(tokens)}
    words = ["theater", "ñandú", "x", "haus"]
    got = languages.word_scores(words, len(words), known, np.vstack([model, np.zeros((1, 2))]))
    uses = np.array([[1.0, 0], [2, 1], [0, 3], [1, 1]])
    counts = languages.expected_pieces(words, uses, known, np.vstack([model, np.zeros((1, 2))]))
    want = np.zeros_like(counts)
    for w, word in enumerate(words):
        ways = list(segmentations(b" " + word.encode(), set(tokens)))
        p = np.array([np.prod([model[number[t]] for t in way], axis=0) for way in ways])
        assert np.allclose(got[w], np.log(p.sum(axis=0)))
        for way, share in zip(ways, p / p.sum(axis=0)):
            for t in way:
                want[:, number[t]] += uses[w] * share
    assert np.allclose(counts, want)


def test_languages_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(languages, "TABLE_WORDS", 20)
    rng = random.Random(5)
    # Made-up sentences of two languages.
    words = {"de": "der die und ist nicht ein schöne haus über straße wir".split(),
             "es": "el la los que una casa está señor calle muy nosotros".split()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang, "clash")
            for i, lang in enumerate(["de", "es"] * 60)]
    schema = "doc_id long, text string, lang string, score string"
    learn = spark.createDataFrame([*rows, (None, "der und", None, ""), (5, None, "es", "")], schema)
    path = languages.default_pieces()
    model = languages.train(learn, path)
    odd = [(1, None, "de", ""), (2, "", None, ""), (3, "123 ½ ² _ !?", "es", ""), (4, "STRASSE UND HAUS", None, ""),
           (4, "STRASSE UND HAUS", None, ""), (None, "la casa", "de", ""), (6, "straße" * 20_000, None, ""),
           (7, "der " + "señorcalle " * 30_000, None, "")]
    found = languages.predicted_languages(spark.createDataFrame(odd, schema), model, path).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in found) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "de"), ("4", "de"), ("6", "de"), ("7", "es"), ("None", "es")]
    assert all(0 <= r.score <= 1 for r in found)
    none = languages.train(learn.limit(0), path)
    assert languages.predicted_languages(learn, none, path).filter("lang_pred = 'und' and score = 0").count() == 122
    assert languages.predicted_languages(learn.limit(0), model, path).count() == 0


def test_held_out_languages(spark):
    """Accuracy on documents that training never saw."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").filter("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
