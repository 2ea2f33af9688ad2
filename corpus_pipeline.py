"""From raw documents to packed training sequences.

Each stage takes the session, the documents left by the stage before it and the
folder of the input tables, and returns the documents it keeps; the last one
returns packed sequences. ``run`` applies them in order and writes every result
to the checkpoint folder, so a stage reads a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.llm.packing import pack_texts
from shelfwright.llm.quality import keep_good_texts
from shelfwright.llm.queries import tokenizer_path
from shelfwright.llm.simhash_dedup import keep_first_copies
from shelfwright.llm.substring_dedup import remove_repeats
from shelfwright.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_good_texts(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of every group of near-copies."""
    return keep_first_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the remaining texts and pack them into training sequences."""
    return pack_texts(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
