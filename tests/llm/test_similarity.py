"""SimHash groups, fingerprints and top-k search against brute force."""

import numpy as np
import pytest

from chairtime.llm import fingerprints, simhash, topk


def test_groups_match_all_pairs(spark, documents, no_documents):
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(300)]
    base = [list(rng.choice(words, 400)) for _ in range(8)]
    texts = []
    for text in base:  # made up: near copies that differ in a word or two
        for n in range(5):
            copy = list(text)
            copy[int(rng.integers(400))] = f"new{n}"
            texts.append((len(texts) + 100, " ".join(copy)))
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = simhash.near_duplicates(rows, "doc_id", "text").collect()
    prints = [r.fingerprint & (2**64 - 1) for r in found]
    group = list(range(len(found)))
    for a in range(len(found)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group = [group[b] if g == group[a] else g for g in group]
    for a, row in enumerate(found):
        ids = [found[b].doc_id for b in range(len(found)) if group[b] == group[a] and found[b].doc_id is not None]
        assert row.component_id == min(ids, default=None)
    assert len(set(group)) < len(found) - 5
    assert simhash.near_duplicates(no_documents, "doc_id", "text").collect() == []
    with pytest.raises(ValueError):
        simhash.links(rows, 3)


def test_entropy_levels_match_each_window():
    text = np.frombuffer(b"abracadabra, she said; " * 9 + b"zzzz" * 40, np.uint8)
    for n, level in enumerate(fingerprints.entropy_levels(text)):
        share = np.unique(text[n : n + fingerprints.WINDOW], return_counts=True)[1] / fingerprints.WINDOW
        assert abs(level - 1000 * -(share * np.log2(share)).sum() / np.log2(fingerprints.WINDOW)) <= 1.5


def test_short_texts_that_share_a_half_are_alike(spark):
    rng = np.random.default_rng(8)
    made = lambda n: "".join(rng.choice(list("etaoin shrdlu.,"), n))
    rows = []
    for n in (12, 20, 33, 62, 64, 66, 100, 126, 174, 178, 300):
        one, other = made(n), made(n)
        rows.append((n, one, one[: n - n // 2] + other[: n // 2], other, one[: n // 2] + "#" + one[n // 2 + 1 :]))
    df = spark.createDataFrame(rows, "n int, a string, half string, other string, edit string")
    rarity = fingerprints.level_counts(df, "a")
    digests = df.select("n", *(fingerprints.digest(c, rarity).alias(c) for c in ("a", "half", "other", "edit")))
    for r in digests.select("n", *(fingerprints.similarity("a", c).alias(c) for c in ("half", "other", "edit"))).collect():
        assert r.half > 0.2 and r.edit > 0.2 and r.other < 0.15, r


def test_likeness_of_equal_edited_and_other_texts(spark, documents, no_documents):
    rng = np.random.default_rng(5)
    one, other = ("".join(rng.choice(list("etaoin shrdlu.,"), 4_000)) for _ in range(2))
    rows = spark.createDataFrame([(1, one, one), (2, one, one[:2_000] + other[:2_000]), (3, one, other), (4, "", None), (5, one, "")], "n int, a string, b string")
    rarity = fingerprints.level_counts(rows, "a")
    made = rows.select("n", fingerprints.digest("a", rarity).alias("a"), fingerprints.digest("b", rarity).alias("b"))
    same, half, none, empty, against_empty = (r.s for r in made.select("n", fingerprints.similarity("a", "b").alias("s")).orderBy("n").collect())
    assert same == 1 and empty == 1 and against_empty == 0
    assert 0.3 < half < 0.7 and none < 0.15
    odd = documents.select("text", fingerprints.digest("text", fingerprints.level_counts(documents, "text")).alias("d")).collect()
    assert len({r.d for r in odd if r.text == "same words here twice"}) == 1
    assert sum(fingerprints.level_counts(no_documents, "text")) == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (300, 8))
    vectors[50:90] = vectors[50]  # a vector that many rows share
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (905, [1.0, 2.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "id long, v array<double>")
    found = {}
    for r in topk.top_k(df.where("id % 10 = 0"), df, "id", "v", 7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    for n in range(0, 300, 10):
        scores = vectors @ vectors[n]
        best = [m for m in np.lexsort((np.arange(300), -scores)) if m != n][:7]
        assert sorted(found[n]) == [(k + 1, m, scores[m]) for k, m in enumerate(best)]
    assert set(found) == set(range(0, 300, 10))
    assert topk.top_k(df.where("false"), df, "id", "v", 7).collect() == []


def test_cells_keep_the_best_and_few_others():
    rng = np.random.default_rng(4)
    vectors, queries = rng.normal(0, 40, (5_000, 32)), rng.normal(0, 40, (40, 32))
    vectors[:, 3] = 7  # a component without extent
    grid = topk.Grid(vectors.min(0), vectors.max(0))
    ids, exact = np.arange(5_000), queries @ vectors.T
    lower, upper = grid.bounds(queries, grid.cells(vectors))
    assert (lower <= exact).all() and (exact <= upper).all()
    kept = 0
    for n, near, bounds in topk.near_cells(queries, np.arange(40), grid.cells(vectors), ids, grid, 5):
        best = [m for m in np.argsort(-exact[n]) if m != n][:5]
        assert set(best) <= set(near.tolist()) and n not in near and (bounds >= exact[n, near]).all()
        kept += len(near)
    assert kept < 0.01 * exact.size
