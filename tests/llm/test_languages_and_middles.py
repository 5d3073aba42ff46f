"""Fill-in-the-middle, language identification and clustering on small rows made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearpanel.llm import centroids, fill_in_middle, language_id

TEXTS = [None, "", "a", "word", "don't stop: 12 things, née à côté \U0001f600!", "has <P> inside", " \n\t", "é" * 50, "Ab1" * 9000, "x" * 40000]


def _plain_middle(doc_id, text):
    """The output and its parts by the plain rule, on whole strings."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


def _sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_middles_match_the_plain_rule_and_lead_back(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 12)]
    rows += [rows[4], rows[8], rows[8], (None, "no id", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle.fill_in_middle(df, keep_output=True).collect()
    want = []
    for doc_id, text, _ in rows:
        n, form, prefix, middle, output = _plain_middle("" if doc_id is None else doc_id, text)
        want.append((doc_id, n, form, prefix, middle, _sha(output), output, _sha(text)))
    assert sorted((tuple(r)[:6] + (bytes(r.output).decode(), r.restored_sha256) for r in got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(df.limit(0)).count() == 0


def test_documents_are_shuffled_once_to_be_rearranged(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    plan = fill_in_middle.fill_in_middle(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


SYLLABLES = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["sch", "ei", "tz", "ung"], "cc": ["que", "oi", "aux", "ment"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_languages_of_held_out_texts_are_found(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.randrange(3, 40)), lang) for i, lang in enumerate(random.Random(6).choices(list(SYLLABLES), k=600))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = language_id.learn(df.where("doc_id < 300"))
    found = {r.id: r for r in language_id.identify(df.drop("lang"), languages).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[300:]) >= 297
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_have_defined_languages(spark):
    texts = [None, "", "12 ... ²", "ba ko", "你好", "BAKO! x_1"]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    learned = spark.createDataFrame([(1, "ba ko ba", "aa"), (2, "sch ei", "bb"), (3, None, "cc"), (4, "x", None)], "doc_id long, text string, lang string")
    languages = language_id.learn(learned)
    assert languages.names == ["aa", "bb"]
    assert [r.lang_pred for r in language_id.identify(df, languages).orderBy("id").collect()] == ["und", "und", "und", "aa", "aa", "aa"]
    nothing = language_id.learn(learned.limit(0))
    assert {r.lang_pred for r in language_id.identify(df, nothing).collect()} == {"und"}
    assert language_id.identify(df.limit(0), languages).count() == 0


def test_a_large_language_is_learned_from_a_bounded_share(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("lang"))
    few = df.withColumn("text", F.concat(F.lit("w"), F.translate(F.col("doc_id").cast("string"), "0123456789", "abcdefghij")))
    known = language_id.learn(few, texts=500).known[0]
    assert 300 < len(known) - 400 < 700


def test_unknown_words_fall_back_to_shorter_parts():
    row = lambda x: np.array([x, -x], dtype=np.float32)
    languages = language_id.Languages(["a", "b"], {0: {"known": row(1)}, 5: {}, 4: {" the": row(2)}, 3: {"the": row(3)}, 2: {"xy": row(4)}, 1: {}})
    assert language_id.word_scores("known", languages)[0] == 1
    assert language_id.word_scores("these", languages)[0] == 2
    assert language_id.word_scores("bathe", languages)[0] == 3
    assert language_id.word_scores("xyz", languages)[0] == 4
    assert language_id.word_scores("q", languages) is None


def _plain_clusters(rows, dims, k):
    """The same rounds on whole Python numbers, one vector after another."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    means = [v for _, v in starts]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((apart(v, m), c) for c, m in enumerate(means)) for _, v in kept]
    for _ in range(3):
        places = assign()
        for c in range(len(means)):
            own = [v for (_, v), (_, p) in zip(kept, places) if p == c]
            if own:
                means[c] = [sum(x) // len(own) for x in zip(*own)]
    places = assign()
    total = lambda c=None: sum(d for d, p in places if c in (None, p))
    return [(i, c, d, total(c), total(), hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(kept, places)]


@pytest.mark.parametrize("dims", [6, 5])
def test_clusters_match_a_plain_version(spark, dims, monkeypatch):
    rng = random.Random(dims)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(dims)]) for i in range(150)]
    rows += [(200, None), (201, [1.0] * (dims + 1)), (202, [None] * dims), (203, [float("nan")] * dims), (204, [float("inf")] * dims), (205, []),
             (206, [40000.5] * dims), (None, [0.5] * dims), *rows[:5], *rows[:5]]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = centroids.cluster(df, dims=dims, k=7)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_plain_clusters(rows, dims, 7), key=str)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_fewer_vectors_than_centroids(spark):
    df = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (3, [1e300] * 64)], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.distance) for r in centroids.cluster(df).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert centroids.cluster(df.limit(0)).count() == 0


def test_segments_lose_no_vector():
    rng = np.random.default_rng(2)
    values = rng.integers(-5, 5, (300, 8))
    pairs, sizes, codes = centroids.dictionary(values)
    rebuilt = [known[places] for known, places in zip(np.split(pairs, np.cumsum(sizes)[:-1]), codes)]
    assert (np.concatenate(rebuilt, axis=1) == values).all() and max(sizes) <= 100
