"""The corpus operators applied to the tables of one folder, with the columns that reports and audits read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.bpe import encode_documents
from estatelens.llm.collocations import collocations
from estatelens.llm.exact_dedup import exact_duplicates
from estatelens.llm.hard_negatives import hard_negatives
from estatelens.llm.language_id import identify_languages
from estatelens.llm.passage_dedup import remove_repeated_passages
from estatelens.llm.secret_scan import KINDS, listed, scan_secrets
from estatelens.llm.simhash import near_duplicates
from estatelens.llm.source_mixing import mix_sources
from estatelens.llm.token_files import read_token_files, write_token_files
from estatelens.llm.toxicity import score_toxicity
from estatelens.llm.url_filter import filter_urls
from estatelens.llm.vector_search import top_candidates
from estatelens.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bucket(column: str, buckets: int):
    """A fixed share of ids by CRC-32 of their digits."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % buckets


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat a whole text, and which of them stays."""
    found = exact_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the ids is held out from learning."""
    held_out = bucket("doc_id", 4) == 2
    found = identify_languages(table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix towards the sources' weights takes."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is held out from learning."""
    held_out = bucket("doc_id", 5) == 0
    scored = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    return encode_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group it falls into."""
    return near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return top_candidates(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and places, and how many are widely copied."""
    base = F.filter("found", lambda x: x["kind"] < 3)
    number = lambda test: F.size(F.filter("found", test)).cast("long")
    of_kind = lambda k: number(lambda x: x["kind"] == k)
    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        of_kind(3).alias("n_owned"), number(lambda x: x["copied"]).alias("n_copied"),
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path)
    return read_token_files(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the host and path of their url."""
    return filter_urls(table(spark, data_dir, "pages"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. The labels of every seventh row are
    moved on by one, so that near rows of other labels exist."""
    vectors = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return collocations(table(spark, data_dir, "documents"))
