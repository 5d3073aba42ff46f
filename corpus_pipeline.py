"""Prepare raw documents for training: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that the one before it left and returns documents again; the last
one returns token ids. ``run`` writes every stage's result to the session's shared checkpoint
folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearpanel.llm import jaccard_join, mixing, quality, queries, secrets
from yearpanel.llm.staging import staged
from yearpanel.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality policy rejects."""
    return quality.keep_passing(docs)


def similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.drop_similar(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.mask_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order."""
    rates = mixing.repetition_rates(docs, mixing.tempered_weights(docs))
    return mixing.poisson_mix(docs, rates, keys=["doc_id"], seed=queries.MIX_SEED, copy_col=None)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to token ids, with digests that prove the way back."""
    return queries.token_digests(docs, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", similar_documents),
    ("secret scans", secret_scan),
    ("source mixing", source_mix),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
