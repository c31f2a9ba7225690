"""The corpus operators over the tables of a folder, with production parameters.

Every function takes (spark, folder of ``<table>.parquet``) and returns one result
for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.alignment import align_tokenizers
from hearth.llm.byte_bpe import round_trip_digests
from hearth.llm.divergence import audit_sources
from hearth.llm.exact_dedup import find_copies
from hearth.llm.language import identify_languages, learn_languages
from hearth.llm.line_dedup import remove_shared_lines
from hearth.llm.mixing import mix_sources
from hearth.llm.near_dedup import find_near_copies
from hearth.llm.neighbours import nearest
from hearth.llm.quality import learn_quality, score_quality
from hearth.llm.secrets import find_secrets
from hearth.llm.storage import fresh_path
from hearth.llm.token_files import read_token_files, write_token_files


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, folds: int) -> Column:
    """The remainder of the CRC-32 of an id's decimal text, which deals rows into folds for good."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return find_copies(spark.read.parquet(f"{tables}/documents.parquet"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds of five."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold("doc_id", 5) != 0)
    return score_quality(docs, learn_quality(docs, labels)).withColumn("held_out", fold("doc_id", 5) == 0) \
        .select("doc_id", "held_out", "score", "predicted")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two folds of three."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(fold("doc_id", 3) != 1), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return identify_languages(docs.drop("lang"), model) \
        .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files in the shared folder, and list each document as read back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return read_token_files(write_token_files(docs, fresh_path(spark, "tokens"), tokenizer_file("word_bpe_49k.json")))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return round_trip_digests(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def boilerplate_free_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_shared_lines(spark.read.parquet(f"{tables}/documents.parquet"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose shingle sets overlap by 85 percent or more."""
    return find_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual the links between their tokens are."""
    return align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds what looks like a secret."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
