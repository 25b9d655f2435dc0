"""Document operators on small made-up rows: nulls, blanks, repeats, ties, empty tables and clashing column names."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bookwise.llm import language, licences, mixing, quality, segmentation, simhash
from bookwise.llm.components import label_components

SCHEMA = "doc_id long, text string, lang string, source string, key string, score double, fingerprint long, doc string"


def _documents(spark, rows):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(*r, "key", 0.5, 1, "doc") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return _documents(spark, [
        (1, "The cat sat on the mat with the other cat.", "en", "a"), (1, "The cat sat on the mat with the other cat.", "en", "a"),
        (2, None, "en", "a"), (3, "", None, None), (4, " \n\t", "de", "b"), (5, "12 + 30 = 42", "en", "b"),
        (6, "Die Katze und der Hund sind auf der Wiese.", "de", None), (None, "Der Hund und die Katze.", None, "b"),
        (7, "the cat " * 20_000, None, "c"), (8, "ﷺ ▁ \\ 'x' \U0001f600", "en", "c"),
    ])


@pytest.fixture(scope="module")
def none(spark):
    return _documents(spark, [])


def test_language_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = language.predict_languages(spark, root)
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_documents(spark, odd, none):
    profiles = language.fit_profiles(odd)
    kept = language.keep_identified(odd, profiles)
    assert kept.columns == odd.columns
    rows = {(r["doc_id"], r["lang"]) for r in kept.collect()}
    assert rows == {(1, "en"), (6, "de"), (None, "de"), (7, "en"), (8, "en")}
    nothing = language.fit_profiles(none)
    assert nothing.nearest("some words") == ("und", 0.0)
    assert language.keep_identified(none, profiles).count() == 0


def test_texts_far_from_every_profile_go(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    draw = random.Random(1)
    junk = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), "Предложение на другом языке", "これは日本語の文章です"]
    made = spark.createDataFrame([(-i, t) for i, t in enumerate(junk, 1)], "doc_id long, text string")
    kept = language.keep_identified(docs.unionByName(made, allowMissingColumns=True), language.fit_profiles(docs))
    assert kept.where("doc_id < 0").isEmpty() and kept.count() == docs.count()


def test_long_text_counts_like_its_parts():
    text = "ab " * 10
    whole = language.count_ngrams(text)
    old, language._PIECE = language._PIECE, 6
    try:
        parts = language.count_ngrams(text)
    finally:
        language._PIECE = old
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts, strict=True))


def test_quality_separates_labelled_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    kept = quality.resample_documents(spark, root).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, kept))
    assert share[1] > 0.98 and share[0] < 0.3


def test_quality_of_odd_documents(spark, odd, none):
    labels = spark.createDataFrame([(1, 1), (6, 1), (5, 0), (2, None), (99, 1)], "doc_id long, quality int")
    weighed, draw = quality.weigh_documents(odd, labels)
    rows = weighed.collect()
    assert len(rows) == odd.count()
    assert {r["log_weight"] for r in rows if r["doc_id"] in (2, 3, 4)} == {0.0}
    assert quality.keep_drawn(odd, labels).columns == odd.columns
    assert quality.keep_drawn(odd, labels.limit(0)).count() == odd.count()
    assert quality.keep_drawn(none, labels).count() == 0


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.random() * 1e6, 5.0, -rng.random()]) for _ in range(500)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 170, 499):
        assert quality.kth_largest(table, "v", k) == sorted(values)[-k]
    assert quality.kth_largest(table, "v", 500) == float("-inf")


def test_fingerprint_equals_its_definition():
    text = "A rose is a rose  is a\trose"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_links_connect_like_brute_force(spark, crowded):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        start = rng.getrandbits(64)
        for _ in range(8):  # a chain of values, each one to three bits from the one before
            values.add(start)
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), crowded=crowded)
    labels = dict(map(tuple, label_components(links).collect()))
    group = {v: v for v in signed}
    for _ in range(len(signed)):
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {v: labels.get(v, v) for v in signed} == group


def test_groups_of_odd_documents(odd, none):
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.group_near_duplicates(odd).collect()}
    assert {(1, 1), (2, 2), (3, 2), (4, 2)} <= groups  # without words: one group
    kept = simhash.keep_one_of_each(odd)
    ids = sorted(r["doc_id"] or 0 for r in kept.collect())
    assert kept.columns == odd.columns and ids == [0, 1, 2, 5, 6, 7, 8]
    assert simhash.keep_one_of_each(none).count() == 0


def test_shares_stop_at_full_sources():
    assert mixing.share_words([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert mixing.share_words([10, 1000], [9, 1]) == pytest.approx([30, 980])
    assert mixing.share_words([0, 5], [1, 1]) == pytest.approx([0, 5])


def test_shards_split_every_quota_without_overlap():
    quotas, shards = np.array([70, 0, 5, 31]), 7
    parts = [mixing.split_quotas(quotas, s, shards) for s in range(shards)]
    for source, quota in enumerate(quotas):
        taken = sorted(i for first, n in parts for i in range(first[source], first[source] + n[source]))
        assert taken == list(range(quota))
    assert {int(n.sum()) for _, n in parts} <= {15, 16}


def test_mix_comes_near_targets(spark, odd, none, data_dir):
    plan = mixing.plan_document_mix(spark, os.path.join(data_dir, "odd")).toPandas()
    assert (plan["taken"] <= 3 * plan["size"]).all()
    sources = plan.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert ((sources["taken"] - sources["target"]).abs() <= 0.02 * sources["target"] + 5).all()
    mixed = mixing.write_order(odd)
    assert mixed.columns == odd.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.write_order(odd).collect()))
    assert mixing.write_order(none).count() == 0


def test_mix_takes_a_document_slightly_above_the_quota(spark):
    docs = _documents(spark, [(1, "a " * 1000, "en", "a"), (2, "b " * 990, "en", "b"), (3, "c " * 10, "en", "b")])
    # Source a should give 990 words and has one document of 1,000.
    mixed = mixing.mix_sources(docs, weights=(0.99, 1.01)).select("doc.doc_id", "target", F.size("shards").alias("times")).collect()
    taken = {r["doc_id"]: r["times"] for r in mixed}
    assert [r["target"] for r in mixed if r["doc_id"] == 1] == [pytest.approx(990)]
    assert taken[1] == 1 and taken[2] == 1 and taken[3] == 2


@pytest.fixture(scope="module")
def vocabulary():
    return segmentation.default_vocabulary()


def test_segmentations_are_distinct_and_read_back(odd, none, vocabulary):
    found = segmentation.sample_segmentations(odd.dropDuplicates(["doc_id"]), vocabulary, samples=3)
    rows = found.withColumn("back", segmentation.decode_pieces(F.col("pieces"), vocabulary)).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert all(r["back"] == texts[r["doc_id"]] and r["restored"] for r in rows)
    assert len({(r["doc_id"], *r["pieces"]) for r in rows}) == len(rows)
    assert {r["doc_id"] for r in rows} == set(texts)
    assert segmentation.sample_segmentations(none, vocabulary).count() == 0


def test_samples_follow_the_probabilities(vocabulary):
    n = 4000
    ways = segmentation.segment(vocabulary, ["hello x"] * n, np.arange(n), 2)
    every = {tuple(w[0]): w[1] for pair in segmentation.segment(vocabulary, ["hello x"], np.array([1]), 200) for w in pair}
    assert sum(np.exp(list(every.values()))) == pytest.approx(1, abs=1e-3)
    for place in (0, 1):
        seen: dict[tuple, int] = {}
        for pair in ways:
            seen[tuple(pair[place][0])] = seen.get(tuple(pair[place][0]), 0) + 1
        for way, log in sorted(every.items(), key=lambda x: -x[1])[:4]:
            p = np.exp(log)
            if place:  # second without replacement: after any other way was first
                p = sum(np.exp(q) * p / (1 - np.exp(q)) for other, q in every.items() if other != way)
            assert seen.get(way, 0) / n == pytest.approx(p, abs=0.035)


def test_licence_phrases_and_notices():
    scan = licences.Automaton(licences.PHRASES, licences.NOTICES).scan
    assert scan(None) == scan(b"") == (0, 0, None, None, "", "", 0.0)
    assert scan("Née: the MIT License, mit\nlicense".encode()) [:6] == (6, 2, 2, 4, "mit", "mit")
    assert scan(b"Licensed under CC BY-NC 4.0.")[4:6] == ("cc-by", "cc-by,cc-by-nc-4.0")
    notice = dict((text, label) for label, text in licences.NOTICES)
    for text, label in notice.items():
        words = text.split()
        broken = " ".join([*words[: len(words) // 2], "##", "inserted", *words[len(words) // 2 :]])
        assert label in scan(f"before {text} after".encode())[5].split(",")
        if len(words) > 10:
            assert label in scan(broken.encode())[5].split(",")
    assert scan(b"the license of this software is the choice of any person")[5] == ""


def test_licence_passages_are_found_with_their_place():
    texts = dict(licences.licence_texts())
    find = licences.Automaton(licences.PHRASES, [*licences.NOTICES, *texts.items()]).find
    for label in ("apache-2.0", "gpl-3.0", "lgpl-2.1", "mpl-2.0", "gfdl-1.3", "artistic-1.0", "cc0-1.0"):
        words = [w.decode() for w in licences.words_of(texts[label].encode())]
        middle = words[len(words) // 2 :][:70]
        middle[30:31] = ["another", "word"]
        found = {m["label"]: (m["first"], m["last"]) for m in find(" ".join(["before"] * 9 + middle + ["after"] * 9).encode())[7]}
        assert label in found and abs(found[label][0] - 9) <= 6 and abs(found[label][1] - 79) <= 6
    twice = " ".join([texts["mit"], "und " * 50, texts["mit"]])
    assert [m["label"] for m in find(twice.encode())[7] if m["first"] in (0, 50 + len(list(licences.words_of(texts["mit"].encode()))))].count("mit") >= 2
    plain = "the terms of the contract apply to any person who takes part in the work of the group and to the use of its name " * 20
    assert find(plain.encode())[7] == []


def test_licence_phrases_equal_a_plain_search(odd):
    automaton = licences.Automaton(licences.PHRASES, [*licences.NOTICES, *licences.licence_texts()])
    rows = odd.select("text", licences.scan_licences(F.col("text"), automaton).alias("f")).select("text", "f.*").collect()
    for row in rows:
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (row["text"] or "").encode().lower().decode())
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def test_licence_words_are_the_same_in_pieces(monkeypatch):
    text = ("über apache license " * 9).encode()
    whole = list(licences.words_of(text))
    monkeypatch.setattr(licences, "_PIECE", 7)
    assert list(licences.words_of(text)) == whole


def test_licences_of_odd_documents(odd):
    found = odd.select(licences.scan_licences(F.col("text"), licences.Automaton(licences.PHRASES, licences.NOTICES)).alias("f"))
    assert found.where("f.n_words is null").count() == 0
