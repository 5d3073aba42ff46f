"""The corpus jobs' result columns and the pipeline's stages, against plain computations. All texts and secrets are made up."""

import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from yearpanel.llm import bpe, queries
from yearpanel.session import new_work_dir

WORDS = "the of and to in a that is was for it with as his on be at by had not are but from or have an they which one you were all her she there would their".split()


def _prose(rng, size):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "er", "ing"]) for _ in range(size)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [None, "", "short", *(_prose(rng, rng.randrange(40, 300)) for _ in range(40))]
    secret = "password = hunter2hunter2 and AKIA" + "Q1" * 9 + " or " + "0f" * 14
    texts += [f"{_prose(rng, 60)} {secret} {_prose(rng, 30)}", texts[10], texts[10], texts[11] + " more", "same words again " * 30, "x " * 3000]
    return [(i, t, "en", f"s{i % 4}", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def base(spark, rows):
    folder = new_work_dir(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_secret_columns(spark, base, rows):
    found = {r.doc_id: r for r in queries.secret_spans(spark, base).collect()}
    patterns = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        spans = sorted((m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, group, least)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = ",".join(s[2] for s in spans)
        assert found[i].base_sha256 == _sha(listed) and found[i].spans == listed
        assert [found[i][f"n_{kind}"] for kind in patterns] == [listed.count(f"{kind}:") for kind in patterns]
    assert found[43].n_assign == found[43].n_access == found[43].n_hex == 1


def test_token_columns(spark, base, rows):
    ranks = bpe.load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t, *_ in rows}
    got = {r.doc_id: tuple(r)[1:] for r in queries.encoded_documents(spark, base).collect()}
    assert got == {i: (len(ids[i]), _sha(b"".join(x.to_bytes(4, "little") for x in ids[i])), _sha(t or "")) for i, t, *_ in rows}
    lengths = {r.doc_id: tuple(r)[1:] for r in queries.token_lengths(spark, base).collect()}
    assert lengths == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 1024) for i, t, *_ in rows}
    assert {x[2] for x in lengths.values()} == {True, False}


def test_quality_columns(spark, base, rows):
    got = {r.doc_id: r for r in queries.quality_ledger(spark, base).collect()}
    for i, text, *_ in rows:
        r, n = got[i], len((text or "").split())
        assert r.n_words == n and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (n < 10 or 100 * r.n_repeat_words > 20 * n)
        assert not (r.base_failed and r.kept)


def test_repeated_string_and_middle_columns(spark, base, rows):
    got = {r.doc_id: r for r in queries.repeated_strings(spark, base).collect()}
    assert (got[44].n_removed, got[44].n_spans) == (len(rows[10][1]), 1) and rows[44][1] == rows[10][1]
    assert got[10].n_removed == 0 and got[10].kept_sha256 == _sha(rows[10][1]) and got[44].kept_sha256 == _sha("")
    middles = {r.doc_id: r for r in queries.middle_digests(spark, base).collect()}
    assert all(middles[i].restored_sha256 == _sha(t or "") for i, t, *_ in rows)


def test_each_stage_works_on_what_the_last_one_left(spark, base, rows):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, texts = docs.columns, {i: t for i, t, *_ in rows}
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, base)
    passing = {r.doc_id for r in queries.quality_ledger(spark, base).where("kept").collect()}
    assert kept.columns == columns and {r.doc_id for r in kept.collect()} == passing
    assert {10, 43, 44} <= passing and not {0, 1, 2, 47, 48} & passing

    single = stages["n-gram Jaccard join"](spark, kept, base)
    assert single.columns == columns and {r.doc_id for r in single.collect()} == passing - {44, 45, 46}

    masked = {r.doc_id: r.text for r in stages["secret scans"](spark, single, base).collect()}
    assert masked.keys() == passing - {44, 45, 46} and masked.pop(43).count("[SECRET]") == 3
    assert all(text == texts[i] for i, text in masked.items())

    mixed = stages["source mixing"](spark, single, base)
    assert mixed.columns == columns and {r.doc_id for r in mixed.collect()} <= passing
    ids = stages["byte-level BPE"](spark, mixed, base)
    assert ids.count() == mixed.count() and ids.where(F.length("ids") != 4 * F.col("n_tokens")).count() == 0


def test_the_whole_pipeline_returns_tokens_of_kept_documents(spark, base):
    tokens = corpus_pipeline.run(spark, base)
    assert tokens.count() > 0 and tokens.where("doc_id in (0, 1, 2, 44, 45, 46, 47, 48)").count() == 0


def test_stages_keep_columns_of_any_name(spark):
    from yearpanel.llm import jaccard_join, mixing

    names = ["doc_id", "text", "source", "row_key", "unit", "count", "chances", "part", "c0"]
    df = spark.createDataFrame([(i, f"text number {i}", "s", *[i * k for k in range(6)]) for i in range(20)], names)
    assert sorted(map(tuple, jaccard_join.drop_similar(df).collect())) == sorted(map(tuple, df.collect()))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mix = mixing.poisson_mix(df, mixing.repetition_rates(df, weights), keys=["doc_id"], copy_col=None)
    assert mix.columns == names and set(map(tuple, mix.collect())) <= set(map(tuple, df.collect()))
