"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage reads what its predecessor wrote, so a run can be resumed from any stage's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.decontaminate import find_contamination
from martlake.llm.language_id import UNDETERMINED, identify_language, train_language_model
from martlake.llm.names import unused
from martlake.llm.packing import pack, token_pieces
from martlake.llm.secret_scan import mask_secrets
from martlake.llm.simhash import near_duplicates
from martlake.session import cut_lineage, scratch_path


def keep_written_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the recognised language into ``lang``; documents without any go.

    Null texts and texts without a letter have no language. Repeated rows are each judged.
    """
    # The judgement's columns may not replace those of the documents.
    aside = {name: unused(docs, f"_{name}") for name in docs.columns
             if name.lower() in ("lang_pred", "score")}
    judged = identify_language(docs.withColumnsRenamed(aside), train_language_model(docs))
    return judged.where(judged["lang_pred"] != UNDETERMINED).select(
        *(F.col("lang_pred" if name == "lang" else aside.get(name, name)).alias(name)
          for name in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, one document stays: that with the least id.

    A document without id stays only if its whole group has none, and of repeated rows one stays.
    Null and empty texts are copies of each other.
    """
    text_key = F.xxhash64("text")
    groups = near_duplicates(docs.select(text_key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("text_key"), "component_id").distinct()
    rows = docs.groupBy(text_key.alias("text_key"), "doc_id").agg(F.count("*").alias("copies"))
    # The least row of each text comes first, so that a text with many copies is one row from there.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copies"))
    kept = cut_lineage(
        rows.groupBy("text_key").agg(least.alias("least")).join(groups, "text_key")
        .groupBy("component_id").agg(F.min(F.struct("least", "text_key")).alias("row"))
        .select(F.col("row.text_key").alias("kept_key"), F.col("row.least.doc_id").alias("kept_id"),
                "row.least.copies"))

    def chosen(condition: str) -> DataFrame:
        same = (text_key == F.col("kept_key")) & docs["doc_id"].eqNullSafe(F.col("kept_id"))
        return docs.join(kept.where(condition), same, "left_semi")

    # Only the few repeated rows are shuffled to find one of each.
    return chosen("copies = 1").unionByName(
        chosen("copies > 1").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text holds a passage of a benchmark item go, whatever their id."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_contamination(texts, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("leak"))
    return docs.join(leaks, F.xxhash64(docs["text"]) == F.col("leak"), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials are masked in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every tokenized document: its token ids and place in a training sequence."""
    return pack(token_pieces(docs, with_ids=True))


STAGES = [
    ("language_id", keep_written_language),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir``; each result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
