"""Prepare a document corpus for training: filter, clean, deduplicate, mix and encode it.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplysentry.llm import boilerplate, mixing, pieces, simhash, toxicity
from supplysentry.llm.queries import DOCUMENTS, LABELS, PIECE_MODEL, tokenizer_path
from supplysentry.llm.stored import shared_folder
from supplysentry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity."""
    return toxicity.without_toxic(docs, read_table(spark, LABELS, tables_dir), threshold=0.7)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that ten or more sources share, and bring ``n_chars`` up to date."""
    return boilerplate.without_boilerplate(docs, min_sites=10).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its target amount of words."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document of the mix, and the text that they decode to."""
    return pieces.encode_and_decode(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each stage's result lies in the shared folder."""
    docs = read_table(spark, DOCUMENTS, tables_dir)
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
