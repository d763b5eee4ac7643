"""Phrase mining, containment fingerprints and whitening against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cinesift.llm import containment, phrases, whitening

RANDOM = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, n string, phrase int"  # the last two clash with results


def texts(count: int) -> list[tuple]:
    words = ["of", "the", "New", "york", "city", "été", "a", "x y", "\x1f"]
    passage = "the quick New York City. of the people, by the people for the people"
    rows = [(i, "".join(RANDOM.choice(words) + RANDOM.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for _ in range(RANDOM.randint(0, 60)))
             + (passage if i % 3 == 0 else ""), RANDOM.choice(["en", "fr", None]), None, None) for i in range(count)]
    return [*rows, *rows[:5], (None, None, "en", None, None), (0, "", "de", None, None), (0, " . ", "und", None, None)]


def plain_phrases(rows, min_count, top):
    """All steps by their definitions, from counts of every phrase."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {}
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    for (lang, words), a in candidates.items():
        inside = [b for (other, longer), b in candidates.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if not any(100 * b >= 80 * a for b in inside):
            cut = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
            left, right = counts[lang, words[:cut[1]]], counts[lang, words[cut[1]:]]
            found.setdefault(lang, []).append((-cut[0], -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score) for lang, some in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(some)[:top], start=1))


@pytest.mark.parametrize("slice_bytes", [1 << 23, 300])
def test_phrases_match_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    rows = texts(250)
    found = phrases.find_phrases(spark.createDataFrame(rows, SCHEMA), per_lang=60, min_count=12)
    want = plain_phrases(rows, 12, 60)
    assert sorted(tuple(r) for r in found.collect()) == want and len({w[0] for w in want}) == 3


def test_phrases_of_empty_tables(spark):
    assert phrases.find_phrases(spark.createDataFrame([], SCHEMA), per_lang=5).count() == 0


def test_chunks_hold_every_phrase_once():
    words = [RANDOM.choice("abcdefghij") for _ in range(3000)]
    chunks, opens = phrases.cut_chunks("en", [" ".join(words).encode(), b"", b"a b"])
    assert len(chunks) > 50 and opens.sum() == 2
    joined = [w for chunk, first in zip(chunks, opens, strict=True) for w in chunk.decode().split()[0 if first else phrases.OVERLAP:]]
    assert joined == [*words, "a", "b"]
    # a passage in other surroundings gives the same chunks but for the first and last ones
    again, _ = phrases.cut_chunks("en", [" ".join(["x"] * 20 + words[500:2500] + ["y"] * 20).encode()])
    assert set(again[2:-2]) <= set(chunks)


def test_frequent_phrases_are_never_missing(spark):
    hashes = np.array([RANDOM.getrandbits(64) for _ in range(3000)], dtype=np.uint64)
    frequent = phrases.Frequent(spark.createDataFrame([(int(h),) for h in hashes.view(np.int64)], "hash long"))
    others = np.array([RANDOM.getrandbits(64) for _ in range(3000)], dtype=np.uint64)
    assert frequent.has(hashes).all() and frequent.has(others).mean() < 0.1


def prose(words: int) -> str:
    return " ".join(str(RANDOM.getrandbits(30)) for _ in range(words))


def test_fingerprints_estimate_containment(spark):
    whole = prose(20_000)
    part, apart = " ".join(whole.split()[4000:7000]), prose(3000)
    rows = [(1, whole), (2, part), (3, apart), (4, None), (5, ""), (6, "one two"), (7, "One  two"), (7, "One  two")]
    frame = containment.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"print": "text"})
    found = {r["doc_id"]: r["print"] for r in frame.collect()}
    assert frame.count() == len(rows) and found[4] == found[5] == "" and found[6] == found[7] != ""
    assert containment.containment(found[1], found[2]) > 0.98 and containment.containment(found[1], found[3]) == 0
    half = containment.fingerprint(part[:len(part) // 2] + apart[:len(apart) // 2])
    assert containment.containment(half, found[2]) == pytest.approx(0.5, abs=0.1)
    assert len(found[1]) // 8 == pytest.approx(20_000 / containment.KEPT_SHARE, rel=0.1)
    assert containment.with_fingerprints(frame.limit(0).select("doc_id", "text"), {"print": "text"}).count() == 0


def test_fingerprints_merge_into_that_of_the_whole():
    for words in (0, 3, 6, 40, 900):
        a, b = prose(words), prose(RANDOM.randint(0, 50))
        both = np.union1d(containment.shingle_hashes(a), containment.shingle_hashes(b))
        assert containment.merged(containment.fingerprint(a), containment.fingerprint(b)) == (
            containment._written(containment._kept(both)) if len(both) else "")
    assert containment.merged("", None) == ""


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 4.0, 1.0, 0.5, 0.1], [3.0, 3.0, 3.0, 1.0, 1.0, 0.0], [1.0, 1.0 - 1e-9, 1.0 - 2e-9, 0.5, 0.5 - 1e-12, 1e-9], [2.0] * 6, [0.0] * 6])
def test_refined_eigenvectors_handle_clusters(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15


def test_whitened_vectors_match_a_dense_solution(spark):
    numbers = np.random.default_rng(2)
    raw = numbers.normal(size=(700, 12)) @ numbers.normal(size=(12, 12)) * 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(raw.tolist() and raw)]
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (903, [1.0], None), (904, [float("inf")] * 12, "x"), (0, rows[0][1], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string")
    vectors = frame.selectExpr("vec_id", "component", f"{whitening.fixed_point('embedding')} AS vector")
    found = whitening.whiten(vectors, "vector", 4).collect()
    assert len(found) == 701 * 4
    x = np.floor(1024 * np.concatenate([raw, raw[:1]]).astype(np.float32).astype(np.float64)).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((700, 4))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 701 and r["identity_error"] < 1e-10
        assert r["deviation"] == sum((701 * int(v) - int(s)) ** 2 for v, s in zip(x[r["vec_id"]], x.sum(axis=0), strict=True)) if r["vec_id"] < 20 else True
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
    signs = np.sign((got * want[:700]).sum(axis=0))
    assert np.abs(got * signs - want[:700]).max() < 1e-8


def test_whitening_of_empty_and_equal_vectors(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), "vector", 2).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], schema), "vector", 2).collect()
    assert sorted(abs(r["whitened"]) for r in line) == pytest.approx([1.0, 1.0])
