"""Jobs over the stored corpus tables: each takes a session and the folder that holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.llm import boilerplate, context_tree, mixing, neighbour_graph, phrases, pieces, piecewise_hash, simhash, token_prefixes, toxicity, url_filter
from supplysentry.sources.tables import read_table

DOCUMENTS, LABELS, EMBEDDINGS, PAGES = "documents", "labels", "embeddings", "pages"
# Hosts with the beginning of a path, and what is to happen to the URLs there.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
# File names in the folder that the environment variable TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_path(file_name: str) -> str:
    """Path of a tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def piecewise_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document."""
    return piecewise_hash.compare_with_edits(read_table(spark, DOCUMENTS, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, DOCUMENTS, tables_dir)
    counted = token_prefixes.token_prefixes(docs, vocabulary_path or tokenizer_path(BYTE_VOCABULARY))
    tokens = token_prefixes.token_count()
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    return mixing.mix(read_table(spark, DOCUMENTS, tables_dir))


def piece_encoding(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    encoded = pieces.encode_and_decode(read_table(spark, DOCUMENTS, tables_dir), model_path or tokenizer_path(PIECE_MODEL))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (three-word shingles, two differing bits)."""
    return simhash.near_duplicates(read_table(spark, DOCUMENTS, tables_dir), shingle_words=3, max_distance=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; scores of 0.7 or more count as toxic."""
    return toxicity.toxicity(read_table(spark, DOCUMENTS, tables_dir), read_table(spark, LABELS, tables_dir), threshold=0.7)


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources share."""
    return boilerplate.line_deduplicated(read_table(spark, DOCUMENTS, tables_dir), min_sites=10)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them (by CRC-32 of the id) teaches nothing."""
    teaches = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return context_tree.score_texts(read_table(spark, DOCUMENTS, tables_dir), teaches)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth id."""
    return neighbour_graph.nearest(read_table(spark, EMBEDDINGS, tables_dir), F.col("vec_id") % 20 == 0, count=20)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together far more often than by chance."""
    return phrases.collocations(read_table(spark, DOCUMENTS, tables_dir), least=100, absorbed_percent=100, most=2000)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rules or else by its letters."""
    return url_filter.judge_urls(read_table(spark, PAGES, tables_dir), URL_RULES)
