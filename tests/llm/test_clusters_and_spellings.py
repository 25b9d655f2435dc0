"""Clustering and spelling variants against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from bookwise.llm import clusters, spellings, texts


def plain_clusters(rows, k, rounds, seed=2):
    """Every vector compared with every centroid in every round."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for i in set(own):
            mine = [v for (_, v), o in zip(rows, own, strict=True) if o == i]
            centroids[i] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("size", [1, 100_000])
def test_clusters_equal_a_full_comparison(spark, monkeypatch, size):
    monkeypatch.setattr(clusters, "BLOCK", 50)
    rng = np.random.default_rng(7)
    rows = [(i, (size * rng.normal(loc=3 * (i % 5), size=4)).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(120)] + rows[5:8]  # copies, and rows that stand there twice
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4),
           (905, [float("inf")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, block int, v string")
    scale = 16
    assigned, centroids = clusters.cluster_vectors(clusters.whole_vectors(table, 4, scale), 12, 6)
    whole = [(i, np.floor(np.array(v) * scale).astype(int).tolist()) for i, v in rows]
    expected, middle = plain_clusters(whole, 12, 6)
    assert sorted(map(tuple, assigned.collect())) == expected
    found = centroids.orderBy("cluster").collect()
    assert [r["centroid"] for r in found] == middle
    assert sum(r["cluster_inertia"] for r in found) == sum(d for _, _, d in expected)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<double>")
    assigned, centroids = clusters.cluster_vectors(clusters.whole_vectors(table, 2), 40)
    assert sorted(r["distance"] for r in assigned.collect()) == [0, 0] and centroids.count() == 2
    assigned, centroids = clusters.cluster_vectors(clusters.whole_vectors(table.limit(0), 2), 40)
    assert assigned.isEmpty() and centroids.isEmpty()


def test_settled_vectors_are_not_rescanned():
    import pyarrow as pa

    points = [[0, 0], [1, 0], [100, 0], [50, 1]]
    block = pa.table({"vec_id": range(4), "v": pa.array(points, pa.list_(pa.int32())), "place": range(4), "block": [0] * 4})
    centroids = np.array([[0, 0], [100, 0]])
    first = clusters.rescan_block(block, pa.table({"cluster": pa.array([], pa.int32())}), centroids, np.zeros(2))
    seen = []
    original, clusters.nearest_two = clusters.nearest_two, lambda p, c: seen.extend(p.tolist()) or original(p, c)
    try:
        clusters.rescan_block(block, first, centroids + [3, 0], np.array([6.0, 6.0]))
    finally:
        clusters.nearest_two = original
    assert seen == [[50, 1]]


# -------------------------------------------------------------- spellings

def plain_spellings(rows, shortest, rarest, commoner):
    counts = Counter(w for t in rows for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= shortest)
    words = {w: n for w, n in counts.items() if n >= rarest}

    def near(a, b):
        cut = {a[:i] + a[i + 1:] for i in range(len(a))}
        other = {b[:i] + b[i + 1:] for i in range(len(b))}
        same = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return same or len(a) == len(b) + 1 and b in cut or len(b) == len(a) + 1 and a in other

    found = {}
    for w, n in words.items():
        close = sorted((-words[o], o) for o in words if near(w, o))
        form = close[0][1] if close and -close[0][0] >= commoner * n else None
        found[w] = form, n, len(close), words[form] if form else None
    out = []
    for w, (form, n, close, form_n) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        out.append((w, form, root, n, close, form_n))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell", [15, 10_000])
def test_spellings_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spellings, "CELL", cell)
    monkeypatch.setattr(spellings, "LEAF", 2)
    draw = random.Random(3)
    base = ["".join(draw.choice("etaoéqz") for _ in range(draw.randint(6, 8))) for _ in range(40)]
    rows = []
    for word in base:
        rows += [word] * draw.choice([3, 20, 200])
        for _ in range(5):
            at, kind = draw.randrange(len(word)), draw.choice(["", "e", "zé", "Q"])
            rows += [word[:at] + kind + word[at + 1:]] * draw.choice([2, 3, 8, 30])
    rows += ["anagram"] * 5 + ["nagaram"] * 5 + ["ÉTOILE étoile"] * 4 + [None, "", "!?", "short"]
    draw.shuffle(rows)
    joined = [" ".join(map(str, filter(None, part))) for part in itertools.batched(rows, 7)] + [None, ""]
    table = spark.createDataFrame([(t, 1) for t in joined], "text string, word int")
    assert sorted(map(tuple, spellings.group_spellings(table).collect()), key=str) == plain_spellings(joined, 6, 5, 5)


def test_spellings_of_no_texts(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "text string")).isEmpty()


def test_pieces_end_at_gaps():
    text = "one two threefour five"
    cut = list(texts.pieces(text, re.compile(" "), 5))
    assert "".join(cut) == text and cut == ["one two", " threefour", " five"]
