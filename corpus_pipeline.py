"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it kept. ``run`` writes
what a stage returns to the cluster's shared folder and reads it again, so a
stage that is repeated after a loss starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.bpe import encode_documents
from estatelens.llm.common import stored
from estatelens.llm.exact_dedup import drop_exact_duplicates
from estatelens.llm.language_id import with_language
from estatelens.llm.simhash import drop_near_duplicates
from estatelens.llm.source_mixing import mixed_documents


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages, learning from the documents that have one, and drop
    documents that are in none: those whose text is null or has no letter."""
    return with_language(docs, F.lit(True))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id; a null id is smaller than any other."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints up to 4 bits apart, that with the smallest id."""
    return drop_near_duplicates(docs, words=4, distance=4)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources come near their weights; documents without a source are one source."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document that the mix takes: doc_id, n_tokens, ids, decoded. An empty text has no ids."""
    return encode_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``. Columns beyond those of
    documents travel along whatever their names, and an empty table gives an empty result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
