"""Jobs over a folder of tables: each takes (spark, data_dir) and returns the operator's result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import clusters, mixing, near_vectors, nearest, packing, personal_data, quality, repeated_bytes, repeated_words, simhash, token_store
from marketlens.llm.tokens import tokenizer_path
from marketlens.sources.feeds import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path()).drop("ids")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated 200-byte strings."""
    return repeated_bytes.remove_repeated_bytes(table(spark, data_dir, "documents")).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated runs of 35 words."""
    return repeated_words.remove_repeated_words(table(spark, data_dir, "documents")).drop("kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a newly written token store, read back from it."""
    return token_store.token_store_round_trip(table(spark, data_dir, "documents"), tokenizer_path())


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors.near_vector_components(table(spark, data_dir, "embeddings"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with a checksum of its centroid."""
    found = clusters.cluster_vectors(table(spark, data_dir, "embeddings"), width=64)
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
