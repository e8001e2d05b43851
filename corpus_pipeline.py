"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the ones
it keeps, with the same columns; the last returns the packed pieces.  ``run``
writes every stage's result down before the next one reads it.  Rows may repeat
and any column may be null; an empty table passes through all stages as such.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.language import fit_language_model, is_held_out, with_known_language
from pricelake.llm.packing import pack_documents
from pricelake.llm.quality import judge_quality
from pricelake.llm.repeats import find_repeats, without_repeats
from pricelake.llm.simhash import near_duplicate_groups
from pricelake.llm.staging import new_folder, stage


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of which no language can be told: null ones, those without letters, and all if no row has a language to learn."""
    return with_known_language(docs, fit_language_model(docs.where(~is_held_out(F.col("doc_id")))))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules reject, null and very short ones among them."""
    return judge_quality(docs).where("kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group; a repeated row stays once."""
    first = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    text_hash = "near_duplicate_text_hash"
    return kept.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without any stay as they are, texts of nothing else go.

    ``n_chars``, where the table has it, is counted anew for cut texts.
    """
    kept = without_repeats(F.col("text"), F.col("repeats"))["kept"]
    cut = find_repeats(docs).select("document", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(kept).alias("text"), F.col("repeats").isNotNull().alias("is_cut"))
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("is_cut"), F.length("text")).otherwise(F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.where("NOT is_cut OR text != ''").select(*(columns.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All texts as token sequences of 4096; a null text is just its end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_language),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, keep in STAGES:
        docs = stage(keep(spark, docs, sf_dir), folder, name)
    return docs
