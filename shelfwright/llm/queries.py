"""Runnable jobs over the text tables: each takes the session and the tables' folder.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and
``conversations`` (conv_id, turn, role, text). Jobs that tokenise read the byte-level
BPE file or the SentencePiece model in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import (
    bpe_automaton,
    chat_format,
    lm_scoring,
    packing,
    piece_merges,
    prefix_trie,
    quality,
    simhash_dedup,
    substring_dedup,
    url_filter,
    vector_dedup,
    vector_search,
    whitening,
)
from shelfwright.llm.vectors import all_finite

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

#: Hosts and paths that are always allowed or blocked.
URL_RULES = [
    url_filter.Rule("org", "/", allow=True),
    url_filter.Rule("example.org", "/es/", allow=False),
    url_filter.Rule("example.org", "/en/1", allow=False),
    url_filter.Rule("com", "/fr/", allow=True),
    url_filter.Rule("com", "/de/", allow=False),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page's url, by rule or by the learned judge."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), URL_RULES)


def score_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality.score_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def link_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, as links per vector and components."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables, "embeddings"))


def digest_tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return bpe_automaton.digest_round_trip(_table(spark, tables, "documents"), tokenizer_path())


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest their turns and learned text."""
    return chat_format.digest_conversations(chat_format.format_conversations(turns))


def count_shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversation prefixes, with what sharing each one saves."""
    return prefix_trie.prefix_trie(turns, conversations)


def score_documents_by_language_model(spark: SparkSession, tables: str) -> DataFrame:
    """How much more each document reads like the well-rated ones than like the whole corpus."""
    good = _table(spark, tables, "labels").filter(F.col("quality") == 1)
    return lm_scoring.score_against_target(_table(spark, tables, "documents"), good)


def digest_documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words per document, how many repeat an earlier document, and a digest of the others."""
    return substring_dedup.digest_kept_words(_table(spark, tables, "documents"))


def group_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it belongs to."""
    return simhash_dedup.near_copies(_table(spark, tables, "documents"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenised document stands in sequences of 1,024 tokens."""
    packed = packing.pack_texts(_table(spark, tables, "documents"), tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def search_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, over components in whole 1,024ths."""
    vectors = _table(spark, tables, "embeddings").filter(all_finite(F.col("embedding")))
    # Rounded in steps of 2**-10 without leaving doubles, which hold every whole number that can occur.
    scaled = F.transform("embedding", lambda x: x.cast("double") * 1024)
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2**52, F.floor(x).cast("double")).otherwise(x))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return vector_search.top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding, in whole 256ths, on the four whitened directions of largest variance."""
    vectors = _table(spark, tables, "embeddings").filter(all_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return whitening.whiten(vectors.select("vec_id", whole.alias("vector")))


def digest_piece_encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document, encoded with SentencePiece and decoded again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return piece_merges.digest_round_trip(_table(spark, tables, "documents"), model)
