"""The corpus jobs over a folder of tables: each reads its table whole and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm import (bpe, centroids, fill_in_middle, html_text, jaccard_join, language_id, mixing, quality, repeated_spans, secrets,
                           sharding, token_counts, vector_search)
from yearpanel.sources.tables import table_path

#: Shards that a training run reads in parallel.
SHARDS = [f"shard-{i:04d}" for i in range(256)]
#: Seed of the training mix.
MIX_SEED = 17
#: Tokens of a training example.
CONTEXT = 1024


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _tokenizer(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80% alike."""
    return jaccard_join.ngram_jaccard_join(_read(spark, base, "documents")).select("doc_id", "n_shingles", "component_id")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the known kinds, and all spans."""
    found = secrets.scan(_read(spark, base, "documents"))
    name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    known = F.filter("spans", lambda s: s["kind"] != "owned")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in secrets.KINDS],
                        F.sha2(F.array_join(F.transform(known, name), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", name), ",").alias("spans"), "n_live")


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of each document, the rules that it fails, and whether it is kept."""
    entries = quality.ledger(_read(spark, base, "documents"), keep=["doc_id"])
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.PROSE_V1).alias("kept"),
                          "failed_rules")


def training_mix(spark: SparkSession, base: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    docs = _read(spark, base, "documents")
    rates = mixing.repetition_rates(docs, mixing.tempered_weights(docs))
    return mixing.poisson_mix(docs, rates, keys=["doc_id"], seed=MIX_SEED)


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the shard that it belongs to."""
    return sharding.assign_shards(_read(spark, base, "documents"), ["doc_id"], SHARDS)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by exact integer inner products."""
    return vector_search.search(_read(spark, base, "embeddings"), F.col("id") % 50 == 0)


def token_lengths(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context of a training example."""
    vocabulary = token_counts.load_vocabulary(_tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    counted = token_counts.count_tokens(_read(spark, base, "documents"), vocabulary)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes that they decode to.

    With ``keep_ids`` the ids themselves come along, as little-endian unsigned 32-bit integers.
    """
    ranks = bpe.load_ranks(_tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return token_digests(_read(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    pages = _read(spark, base, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    left = repeated_spans.remove_repeats(_read(spark, base, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_digests(spark: SparkSession, base: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the output and of what it leads back to."""
    done = fill_in_middle.fill_in_middle(_read(spark, base, "documents"))
    return done.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = _read(spark, base, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    languages = language_id.learn(docs.where(~held_out))
    found = language_id.identify(docs, languages).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its nearest of 16 centroids after three rounds."""
    return centroids.cluster(_read(spark, base, "embeddings"))
