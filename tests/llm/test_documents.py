"""Corpus jobs on small documents, against plain Python versions. All texts and secrets are made up."""

import hashlib
import itertools
import os
import random
import re
import string
from fractions import Fraction

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearpanel.llm import bpe, jaccard_join, mixing, quality, queries, repeated_spans, secrets, sharding, token_counts
from yearpanel.llm.suffix_order import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, signature string"


def _near_copies(seed=3):
    """Groups of texts that differ in a few words, so that some pairs lie near the threshold."""
    rng = random.Random(seed)
    texts = []
    for size in (5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 40, 90, 200):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    odd = [None, "", " \n\t ", "one", "One", "two words", "é" * 60, "a" * 5000, "same line\n" * 40, "x\x00y   z"]
    rows = [(i, t, "en", f"s{i % 3}", "extra") for i, t in enumerate(odd + _near_copies())]
    rows += [rows[20], (None, rows[21][1], None, None, None), (5, "another text under a known id", "en", "s1", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_jaccard_join_matches_all_pairs(docs, none):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for _, t in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    want = [(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))]
    got = jaccard_join.ngram_jaccard_join(docs)
    assert _rows(got.select("doc_id", "n_shingles", "component_id")) == sorted(want, key=str)
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert kept.where("size(split(text, ' ')) > 5").count() == len({g for g, w in zip(group, words) if len(w) > 5})
    assert jaccard_join.ngram_jaccard_join(none).count() == 0


def test_linked_sets_share_signatures_and_unrelated_short_ones_do_not():
    signatures, rng = jaccard_join.Signatures(Fraction(4, 5)), np.random.default_rng(5)

    def random_set(size):
        return np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))

    for size in [*range(1, 60)] * 20 + [200, 900] * 20:
        a = random_set(size)
        gone, added = rng.integers(0, size // 5 + 1), rng.integers(0, size // 4 + 1)
        b = np.union1d(a[rng.permutation(size)[gone:]], random_set(added))
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            mine, other = ({level: (signed, spare) for signed, level, spare in signatures.of(x)} for x in (a, b))
            assert any(len(np.intersect1d(mine[x][0], other[x][0])) > max(mine[x][1], other[x][1]) for x in mine.keys() & other)
    for size in range(1, 30):
        signed = [np.unique(np.concatenate([s for s, _, _ in signatures.of(random_set(size))])) for _ in range(2000)]
        assert np.unique(np.concatenate(signed), return_counts=True)[1].max() <= 10


def test_quality_measures_match_plain_counts(docs, none):
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.ledger(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)) in got
    kept = quality.keep_passing(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.ledger(none).count() == 0


def test_ablation_counts_rows_that_fail_one_rule_alone(docs):
    entries = quality.ledger(docs)
    bits = [r.failed_rules for r in entries.collect()]
    for row in quality.ablation(entries, quality.PROSE_V1).collect():
        bit = 1 << list(quality.RULES).index(row["rule"])
        assert (row.failed, row.failed_alone) == (sum(b & bit > 0 for b in bits), bits.count(bit))


def test_secrets_are_found_where_plain_patterns_find_them(spark, none):
    own, copied = "Zx81kQp04LmN77vbTr2s", "Ab12Cd34Ef56Gh78Ij90"  # made-up strings, no real credentials
    texts = ["token = abcdef and PASSWORD:'p4ssw0rd!' secret=token: abcdefgh", "é AKIA" + "A1" * 9 + " AKIA12", "ab" * 12 + "g" + "0" * 30,
             f"left {own} right", f"copy {copied}", f"another copy {copied}", None, ""]
    rows = [(i, t, "en", f"s{i}", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan(df).collect()}
    for i, text in enumerate(texts):
        want = []
        for place, (kind, (pattern, group, least)) in enumerate(secrets.KINDS.items()):
            want += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert [(s[0], s[1], s[2]) for s in found[i] if s[0] != "owned"] == [(k, a, b) for a, _, k, b in sorted(want)]
    assert ("owned", 5, 5 + len(own)) in found[3]
    assert found[4] == found[5] == []
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    assert masked[3] == "left [SECRET] right" and masked[4] == texts[4] and masked[6] is None
    assert secrets.scan(none).count() == 0


def test_copying_a_document_leaves_its_secrets_live(spark):
    own, reused, example = "Qw73mZp10LxN86vcTr5e", "Hj42kYt98BnM15sdFg6u", "Po29iUy64TrE37wqAs8d"  # made-up strings, no real credentials
    held = [(f"mine {own}", "ab"), (f"first {reused}", "ab"), (f"second {reused}", "b"), (f"one {example}", "a"), (f"two {example}", "bc")]
    rows = [(i, t, "en", s, None) for i, (t, s) in enumerate((t, s) for t, sources in held for s in sources)]
    found = secrets.scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [len(r.spans) for r in sorted(found, key=lambda r: r.id)] == [1, 1, 1, 1, 1, 0, 0, 0]


def test_random_keys_are_candidates_with_few_digits_too(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices(letters, k=size)) for size in (20, 24, 32) for letters in (  # made-up strings, no real credentials
        string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters) for _ in range(100)]
    words = ["Geschwindigkeitsbegrenzung", "internationalization", "anticonstitutionnellement", "how-to-build-a-web-page", "getElementsByClassName"]
    df = spark.createDataFrame([(i, f"a {t} b") for i, t in enumerate(keys + words)], "id int, text string")
    found = {r.id for r in df.where(F.size(secrets.unnamed_candidates(F.col("text"))) > 0).collect()}
    assert len(found) >= 0.98 * len(keys) and max(found) < len(keys)


def test_ordinary_strings_are_no_candidates(spark):
    texts = ["https://example.com/2021/03/15/how-to-bake-sourdough-bread", "docs/guides/2023-04-17-release-notes", "IMG_20230415_143022-edited-version2",
             "550e8400-e29b-41d4-a716-446655440000", "order-550e8400-e29b-41d4-a716-446655440000", "2023-04-17/2023-05-18/2023-06-19", "src/main/java/com/example/Server2Test",
             "https://files.example.com/d/1aZ9xQ7Lk3Vb8Nm2Pw5Rt6Yu/view", "978-3-16-148410-0-978-3-16", "chapter12/section03/figure_0042-final", "====================================",
             "the_quick_brown_fox_jumps_over_13_dogs", "kitchen-table-oak-180x90cm-natural", "MAX_CONNECTIONS_PER_HOST_2"]
    df = spark.createDataFrame([(f"see {t} there",) for t in texts], "text string")
    assert [r.text for r in df.where(F.size(secrets.unnamed_candidates(F.col("text"))) > 0).collect()] == []


def test_random_keys_with_separators_are_candidates(spark):
    rng = random.Random(9)
    letters = string.ascii_letters + string.digits + "-_"
    keys = ["".join(rng.choices(letters, k=size)) for size in (24, 32, 43) for _ in range(200)]  # made-up strings, no real credentials
    df = spark.createDataFrame([(f"a {t} b",) for t in keys], "text string")
    assert df.where(F.size(secrets.unnamed_candidates(F.col("text"))) > 0).count() >= 0.98 * len(keys)


def test_a_string_in_many_repositories_of_its_owner_is_an_example(spark):
    rows = [("own", i, "one", f"repo{i % 3}") for i in range(100)] + [("template", i, "one", f"repo{i}") for i in range(100)]
    judged = secrets.ownership(spark.createDataFrame(rows, "secret string, copy long, owner string, repo string"))
    assert {(r.secret, r.n_owners, r.n_repos, r.live) for r in judged.collect()} == {("own", 1, 3, True), ("template", 1, 100, False)}


def test_masking_keeps_columns_of_any_name(spark):
    own = "Zx81kQp04LmN77vbTr2s"  # a made-up string, no real credential
    df = spark.createDataFrame([(1, f"a {own}", "s", "en", 5, [1], "k")], "doc_id long, text string, source string, lang string, _key int, spans array<int>, text_key string")
    got = secrets.mask_secrets(df)
    assert got.columns == df.columns and tuple(got.first()) == (1, "a [SECRET]", "s", "en", 5, [1], "k")


def test_mix_follows_the_weights_and_repeats_itself(spark, none):
    df = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double")
    rates = mixing.repetition_rates(df, weights, total=8000)
    mix = mixing.poisson_mix(df, rates, keys=["doc_id"], seed=5)
    counts = {r["source"]: r["count"] for r in mix.groupBy("source").count().collect()}
    assert abs(counts["big"] - 2000) < 250 and abs(counts[None] - 6000) < 400
    assert _rows(mix) == _rows(mixing.poisson_mix(df.repartition(5), rates, keys=["doc_id"], seed=5))
    assert mixing.poisson_mix(none, mixing.repetition_rates(none, mixing.tempered_weights(none))).count() == 0


def test_shards_are_even_and_mostly_stay_when_one_is_added(spark, docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 5003), sharding.lookup_table([*names, "s10"], 5003)
    assert max(map(before.count, names)) - min(map(before.count, names)) <= 1
    moved = sum(a != b for a, b in zip(before, after))
    assert 5003 / 11 - 1 <= moved < 1.5 * 5003 / 11
    placed = sharding.assign_shards(docs.withColumn("Shard", F.lit("old")), ["doc_id"], names, 5003)
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0


def test_tokens_match_the_libraries(docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    more = docs.unionByName(docs.limit(1).withColumn("text", F.lit("a<|endoftext|> b ' don't  12² \U0001f600")).withColumn("doc_id", F.lit(99)))
    want = sorted(((r.doc_id, len(i := library.encode_ordinary(r.text or "")), i, r.text or "") for r in more.collect()), key=str)
    done = bpe.decode(bpe.encode(more, ranks), ranks).collect()
    got = [(r.id, r.n_tokens, [int.from_bytes(r.ids[k : k + 4], "little") for k in range(0, len(r.ids), 4)], r.data.decode()) for r in done]
    assert sorted(got, key=str) == want
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counted = token_counts.count_tokens(more, token_counts.load_vocabulary(f"{folder}/byte_bpe_50k.json"))
    assert _rows(counted) == sorted(((r.doc_id, len((r.text or "").encode()), len(other.encode(r.text or "", add_special_tokens=False).ids))
                                     for r in more.collect()), key=str)
    assert bpe.encode(none, ranks).count() == 0


def test_suffix_array_is_the_sorted_order():
    rng = random.Random(11)
    texts = [b"", b"a", b"aaaa", b"banana", b"abababab", bytes(range(256)), b"\x00\xff" * 20]
    texts += [bytes(rng.randrange(k) for _ in range(rng.randrange(60))) for k in (1, 2, 3, 250) for _ in range(200)]
    for data in texts:
        assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_first_owners_are_the_smallest_ids():
    rng = random.Random(12)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(5, 30))) for _ in range(80)]
    ids = np.array([rng.randrange(50) for _ in texts])
    strings = [(t[k : k + 5], i) for t, i in zip(texts, ids) for k in range(len(t) - 4)]
    want = [min(i for other, i in strings if other == x) for x, _ in strings]
    assert repeated_spans.first_owners(texts, ids, 5).tolist() == want
    assert repeated_spans.smallest_owners(texts, ids, np.zeros(len(texts)), 5).tolist() == want
    # texts of different groups share no string
    letters = [b"ab", b"cd", b"ef", b"gh"]
    texts = [bytes(rng.choice(letters[k // 20]) for _ in range(rng.randrange(5, 30))) for k in range(80)]
    grouped = repeated_spans.smallest_owners(texts, ids, np.arange(80) // 20, 5)
    assert grouped.tolist() == repeated_spans.first_owners(texts, ids, 5).tolist()


def test_repeated_strings_are_cut_as_by_brute_force(spark, docs, none):
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()  # which of two rows stays is decided once
    texts = sorted((r.doc_id, (r.text or "").encode()) for r in named.collect())
    first, want = {}, []
    for i, data in texts:
        cut = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                cut[k : k + 50] = b"\x01" * 50
        kept = bytes(b for b, c in zip(data, cut) if not c)
        want.append((i, len(data), len(data) - len(kept), len(re.findall(b"\x01+", bytes(cut))), hashlib.sha256(kept).hexdigest()))
    got = repeated_spans.remove_repeats(named)
    assert sorted((r.id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got.collect()) == want
    assert sum(w[2] for w in want) > 0
    assert repeated_spans.remove_repeats(none).count() == 0
