"""Prepare a corpus for training: from raw documents to a deduplicated, mixed and tokenized one.

Each stage takes (spark, docs, folder of tables) and works on all documents that the
stage before it kept. All but the last return the columns of ``docs``, extra ones
included; names that start with ``_stage_`` are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.byte_bpe import encode_documents
from hearth.llm.exact_dedup import find_copies, normalized
from hearth.llm.language import UNKNOWN, has_letter, identify_languages, learn_languages
from hearth.llm.mixing import mix_sources
from hearth.llm.near_dedup import find_near_copies
from hearth.llm.queries import tokenizer_file
from hearth.llm.storage import keep


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter; fill in languages that are missing, if any could be learned."""
    model = learn_languages(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = identify_languages(docs.where(has_letter("text")), model, prediction_column="_stage_lang", score_column="_stage_score")
    return found.withColumn("lang", F.coalesce("lang", F.nullif("_stage_lang", F.lit(UNKNOWN)))).select(*docs.columns)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose _stage_id and _stage_text are in ``kept``, each pair once."""
    same = docs["_stage_id"].eqNullSafe(kept["_kept_id"]) & (docs["_stage_text"] == kept["_kept_text"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["_stage_id", "_stage_text"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct()
    marked = docs.withColumns({"_stage_id": F.col("doc_id"), "_stage_text": F.sha2(normalized("text"), 256)})
    return _only(marked, kept).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of linked near duplicates, keep the document with the smallest id, and one without an id only if none has one.

    Documents are linked from a similarity of 0.8; the number of bands finds such a pair
    with a probability of 0.99999. Documents that share an id are told apart by their texts.
    """
    marked = docs.withColumn("_stage_row", F.xxhash64("doc_id", "text"))
    groups = find_near_copies(marked, "_stage_row", percent=80, bands=38).select("_stage_row", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_stage_row"))["_stage_row"]
    kept = marked.select("_stage_row", "doc_id").join(groups, "_stage_row").groupBy("component_id").agg(first.alias("_stage_row"))
    return marked.join(kept, "_stage_row", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document stands in the result once for each time that the mix begins it; texts
    are never cut.
    """
    marked = docs.withColumn("_stage_row", F.xxhash64(*docs.columns))
    times = mix_sources(marked, id_column="_stage_row").where("taken > 0") \
        .groupBy("_stage_row").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_stage_times"))
    return marked.join(times, "_stage_row").withColumn("_stage_copy", F.explode(F.sequence(F.lit(1), "_stage_times"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Byte-level BPE ids of each document, from which its text can be decoded."""
    encoded = encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the documents table; each one's result is written and read again by the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables)
