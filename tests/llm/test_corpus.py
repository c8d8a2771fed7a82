"""Corpus operators against brute-force versions and exact round trips on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import tracemalloc
import zipfile
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from fareflow.llm import (archives, byte_pairs, components, exact_dedup, language_model, licenses, near_dedup,
                          neighbours, packing, quality)

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


# Nulls, empty and white texts, copies, repeated rows, a null id and one long text.
ROWS = [(1, "The same  text here\n"), (2, "The same text here "), (2, "The same text here "), (3, None), (4, ""),
        (5, " \t"), (6, "x"), (None, "x"), (7, prose(30_000, 1)), (8, "Ünï ¿códe? 日本語 😀 it's\n\n  done"), (9, prose(300, 2)),
        (10, prose(300, 2) + " Extra"), (11, "<|endoftext|> CC BY general public license cc by")]
SCHEMA = "doc_id long, text string, keep_id string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", 1) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none):
    def check(found):
        rows = {(r.doc_id, r.keep_id, r.group_size) for r in found}
        assert {(1, 1, 3), (2, 1, 3), (3, 3, 2), (4, 3, 2), (6, 6, 2), (None, 6, 2), (5, 5, 1)} <= rows
        assert len(found) == len(ROWS) and sum(r.kept for r in found) == 9

    check(exact_dedup.exact_copies(docs).collect())
    # A digest that collides all the time changes nothing, as bytes are compared.
    check(exact_dedup.exact_copies(docs, digest=lambda t: F.substring(F.md5(t), 1, 1)).collect())
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 9
    assert exact_dedup.exact_copies(none).count() == 0


def brute_simhash(text: str) -> int:
    tokens = text.encode().lower().split() if text.isascii() else near_dedup.words(text.encode())
    width = min(3, len(tokens))
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + width]), 42) for i in range(len(tokens) - width + 1)] if tokens else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs, none):
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    texts = {i: t or "" for i, t in ROWS if i != 7}
    for r in found:
        if r.doc_id in texts:
            assert int(r.fingerprint, 16) == brute_simhash(texts[r.doc_id])
    assert {r.component_id for r in found if r.doc_id in (3, 4, 5)} == {3}
    assert near_dedup.near_duplicates(none).count() == 0


def test_fingerprint_links_connect_as_brute_force(spark):
    rng = np.random.default_rng(3)
    # One dense group whose posting lists are long, and scattered near pairs.
    centre = int(rng.integers(1 << 62))
    fps = {centre ^ sum(1 << int(b) for b in rng.choice(12, rng.integers(0, 5), replace=False)) for _ in range(300)}
    for _ in range(200):
        x = int(rng.integers(1 << 62))
        fps |= {x, x ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 6), replace=False))}
    fps = sorted(fps)
    root = {f: f for f in fps}

    def top(f):
        while root[f] != f:
            f = root[f]
        return f

    for i, a in enumerate(fps):
        for b in fps[:i]:
            if (a ^ b).bit_count() <= 3:
                root[max(top(a), top(b))] = min(top(a), top(b))
    links = near_dedup.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"))
    found = {r.node: r.root for r in components.components(links).collect()}
    assert {f: found.get(f, f) for f in fps} == {f: top(f) for f in fps}


def test_word_table_stays_small():
    """Texts of ever new words; a stand-in for the tokenizer gives each the same ids."""
    table = packing.WordIds(packing.default_tokenizer())
    ids = SimpleNamespace(ids=[5, 6])
    table.tokenizer = SimpleNamespace(encode=lambda word, add_special_tokens: ids)
    tracemalloc.start()
    for at in range(0, 1_000_000, 1000):
        assert len(table.of(" ".join(map(str, range(at, at + 1000))).encode())) == 8000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6, peak


def test_packing(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(docs, with_ids=True)
    placed = packing.pack(pieces).collect()
    ids = {}
    for r in sorted(placed, key=lambda r: r.start):
        assert zlib.crc32(r.ids) == r.ids_crc32 and r.length <= 2048
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for doc, text in ROWS:
        if doc != 2:
            assert ids[doc] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack(packing.token_pieces(none)).count() == 0


def test_best_two_fit_uses_every_length_once():
    # Greedy filling leaves 6+3 and a gap of 1; 2+2 fits it.
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)
    counts = {int(n): int(c) for n, c in zip(*np.unique(np.random.default_rng(1).integers(1, 101, 5000), return_counts=True))}
    plan = packing.best_two_fit(counts, 100)
    assert {n: sum(t.count(n) * k for t, k in plan) for n in counts} == counts
    assert all(sum(t) <= 100 for t, _ in plan)
    assert sum(k for _, k in plan) <= 1.01 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6))
    vectors[:90] = vectors[0]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 6, 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = neighbours.top_inner_products(neighbours.whole_vectors(table), F.col("vec_id") % 20 == 0, top=7, pivots=5)
    whole = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -score)) if j != q][:7]
        expected |= {(q, k + 1, int(j), int(score[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    assert neighbours.top_inner_products(neighbours.whole_vectors(table.limit(0)), F.lit(True)).count() == 0


def test_short_vectors_end_in_zeros(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [1.0]), (2, [0.0, 1.0]), (3, []), (4, [0.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.top_inner_products(neighbours.whole_vectors(table, 1), F.col("vec_id") == 0)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(4, 3), (2, 2), (1, 1), (3, 0)]


def plain_scores(rows: list[tuple]) -> dict:
    """Scores by dictionaries of word runs: (n_tokens, n_known, train_tokens, base_score, score) of each id."""
    texts = {i: ["<s>", *(w.decode() for w in (t or "").encode().lower().split()), "</s>"] for i, t in rows}
    train = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    seen = Counter(tuple(t[i:i + n]) for t in train for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(len(t) - 1 for t in train)
    size = total + len({w for t in train for w in t[1:]}) + 1

    def chain(t: list[str], i: int, out: int) -> list[float]:
        """Probabilities of word ``i`` after 0, 1 and 2 words; ``out`` is 1 to leave this place out."""
        p = [(seen[t[i],] - out + 1) / (size - out)]
        for n in (1, 2):
            context = tuple(t[max(0, i - n):i])
            if len(context) < n or seen[context] < 2:
                break
            many = seen[context] - out
            rest = many ** language_model.VARIETY
            p.append((seen[*context, t[i]] - out + rest * p[-1]) / (many + rest))
        return p

    gain: Counter = Counter()
    for t in train:
        for i in range(1, len(t)):
            p = chain(t, i, 1)
            for n in range(1, len(p)):
                gain[tuple(t[i - n:i])] += round(language_model.GRAIN * math.log(p[n] / p[n - 1]))
    least = language_model.GRAIN * language_model.LEAST_GAIN
    result = {}
    for key, t in texts.items():
        score = 0.0
        for i in range(1, len(t)):
            p = chain(t, i, 0)
            score += math.log10(p[max([0, *(n for n in range(1, len(p)) if gain[tuple(t[i - n:i])] >= least)])])
        base = sum(math.log10((seen[w,] + 1) / size) for w in t[1:])
        result[key] = len(t) - 1, sum(seen[w,] > 0 for w in t[1:]), total, base, score
    return result


def test_language_model_equals_plain_counts(spark, none):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(WORDS[:40]) + rng.choice(["", " of the", " Of"]) for _ in range(rng.randint(0, 60))))
            for i in range(150)]
    # Copies, odd texts, and words that differ in a control character only.
    rows += [(200 + i, prose(60, i // 2)) for i in range(40)] + [(900, None), (901, ""), (902, "a\0b a\1b a\0b")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(3)
    found = {r.doc_id: r for r in language_model.text_scores(table).collect()}
    expected = plain_scores(rows)
    assert found.keys() == expected.keys()
    for key, (n, known, total, base, score) in expected.items():
        r = found[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.held_out == (zlib.crc32(str(key).encode()) % 7 == 2)
        assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(score))
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("text_blocks")]
    assert language_model.text_scores(none).count() == 0
    repeated = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert len({r.score for r in language_model.text_scores(repeated).collect()}) == 1


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://example.com/{i}", f"<p>{i % 4}</p>" * 50) for i in range(20)]
    rows += [(30, None, None), (31, "http://example.com/a b", ""), (None, "http://example.com/n", "<p>1</p>" * 50), (19, rows[19][1], rows[19][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = archives.write_archives(pages, f"file://{tmp_path}/warc")
    found = archives.read_archives(files, with_payload=True).collect()
    assert len(found) == len(rows)
    html = {i: (t or "").encode() for i, _, t in rows}
    for r in found:
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html[r.page_id]).digest()).decode()
        if r.page_id is not None:
            last = max(i for i, t in html.items() if i is not None and t == html[r.page_id])
            assert r.refers_to == (None if last == r.page_id else last)
            assert r.payload == (html[r.page_id] if last == r.page_id else None)
    assert archives.write_archives(pages.limit(0), f"file://{tmp_path}/none").count() == 0


def test_zip64_directory():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as pack:
        for i in range(70_000):
            pack.writestr(f"{i}", b"")
        pack.writestr("last", b"payload")
    start, size = archives.zip_members(data, len(data.getvalue()))["last"]
    assert data.getvalue()[start:start + size] == b"payload"


def test_byte_pairs_equal_the_library(docs, none):
    import tiktoken

    ranks = {t: i for i, t in byte_pairs.token_bytes(byte_pairs.default_ranks()).items()}
    codec = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs)).collect()
    expected = [(i, codec.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.ids, bytes(r.data))) for r in found)
    assert byte_pairs.encode_documents(none).count() == 0


def test_words_of_any_characters():
    split = byte_pairs.word_splitter()
    whole = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    rng = random.Random(5)
    common = " \n\t\x1c\x85\xa0\u2028\u3000'stx0"
    for top in (0x80, 0xD800, 0x1F700):
        for _ in range(300):
            text = "".join(rng.choice(common) if rng.random() < 0.5 else chr(rng.randrange(top)) for _ in range(80))
            text = text.encode(errors="ignore").decode()
            assert split(text) == whole.findall(text)


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    unary, step, sizes = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([3, 1, 3])
    log_p, _, _ = quality.marginals(unary, sizes, step)
    for at, n in ((0, 3), (3, 1), (4, 3)):
        weight = {}
        for y in np.ndindex(*(2,) * n):
            weight[y] = np.exp(sum(unary[at + i] * y[i] for i in range(n)) + sum(step[a, b] for a, b in zip(y, y[1:])))
        for i in range(n):
            good = sum(w for y, w in weight.items() if y[i]) / sum(weight.values())
            assert np.exp(log_p[at + i, 1]) == pytest.approx(good)


def test_quality_on_held_out_documents(spark, docs, none):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)
    model = (np.zeros(3 * quality.CELLS + 2), np.zeros((2, 2)))
    assert {round(r.score, 9) for r in quality.scored(docs, model).collect()} == {0.5}
    assert quality.scored(none, model).count() == 0


def test_licenses(spark, docs, none):
    rows = {r.doc_id: r for r in licenses.notices_in(docs).collect()}
    assert [(h.label, h.word) for h in rows[11].hits if not h.fuzzy] == [("cc-by", 1), ("cc-by", 6), ("gpl", 3)]
    assert rows[3].n_words == 0 and rows[3].hits == []
    text = "one two Released undr the MIT-licence. " + prose(100, 5)
    hit, = licenses.notices_in(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().hits
    assert (hit.label, hit.fuzzy, hit.word, hit.edits) == ("mit", True, 2, 2)
    assert licenses.notices_in(none).count() == 0


def test_license_columns_equal_a_plain_scan(spark, tmp_path):
    rng = random.Random(11)
    parts = ["cc", "by", "CC-BY", "general", "public", "license", "all rights", "reserved", "é", "x1", "\n"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 80)))) for i in range(200)]
    # Long texts must not take time by the square of their length.
    rows += [(900, None), (901, ""), (902, "cc by " * 300_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    for key, text in rows:
        words = regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hits = [(i, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
                for i in range(len(words)) if words[i:i + len(p)] == p]
        places = [i for i, _ in hits]
        r = found[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
