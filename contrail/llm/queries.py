"""The operators as jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    archives,
    mixing,
    near_duplicates,
    packing,
    prefix_trie,
    quality,
    repeats,
    rules,
    search,
    secrets,
    surrogates,
    toxicity,
    vector_codes,
)
from contrail.llm.text import read_table, word_count


def prefer_longer() -> Column:
    """Texts of fewer than 200 words are less likely to be repeated in a mix."""
    return F.greatest(F.least(word_count(F.col("text")), F.lit(200)), F.lit(20)) / 200


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), prefer_longer())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return rules.judge(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every 20th vector among all vectors."""
    return search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens; the vocabulary lies in the folder named by TOKENIZER_DIR."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def replace_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data; with one fixed key, so reruns agree."""
    replaced = surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), key="documents")
    return replaced.select("doc_id", "text", F.size("kinds").alias("n_replaced"), "kinds")


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    found = near_duplicates.similarity_classes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without its repeated strings of 100 bytes, as counts and a hash."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code of every vector, with its error and its label's error."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared beginnings of all conversations, which first take up to three turns from the 20th conversation before them."""
    turns = prefix_trie.ordered_turns(read_table(spark, tables_dir, "conversations"))
    return prefix_trie.trie(prefix_trie.with_shared_starts(turns))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back: payload, record type and the page a revisit stands for."""
    return archives.archive_pages(read_table(spark, tables_dir, "pages"))
