"""Corpus jobs over a folder of tables, with production parameters.

Every function takes the session and the folder that holds ``documents``,
``embeddings``, ``pages`` and ``benchmark`` as Parquet, works on the whole
table and returns ids, counts and digests of what its operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.byte_pairs import decode_ids, encode_texts
from pricelake.llm.language import identify_languages
from pricelake.llm.minhash import similar_documents
from pricelake.llm.packing import pack_documents
from pricelake.llm.quality import judge_quality
from pricelake.llm.repeats import find_repeats, without_repeats
from pricelake.llm.resampling import resample
from pricelake.llm.simhash import near_duplicate_groups
from pricelake.llm.staging import new_folder, stage
from pricelake.llm.token_store import read_token_store, write_token_store
from pricelake.llm.vector_search import top_inner_products
from pricelake.llm.warc import read_archive, write_archive


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 highest inner products of every 50th vector with all others."""
    return top_inner_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token store, read it back, and tell what it holds."""
    store = new_folder(spark, "stored-tokens")
    write_token_store(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("byte_bpe_50k.json"), store)
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))


def quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    judged = judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
    return judged.select("document.doc_id", "measures.*", "base_failed", "kept", F.col("quality").alias("posterior"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the 20-word windows that also start earlier in the corpus."""
    found = find_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    cut = found.select("document.doc_id", without_repeats(F.col("text"), F.col("repeats")).alias("cut"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode the written ids, and tell what came out."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = stage(encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), ranks), new_folder(spark, "byte-pairs"), "ids")
    decoded = decode_ids(encoded, ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and tell what each record holds."""
    folder = new_folder(spark, "archived-pages")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archive(spark, folder).drop("payload", "url")


def similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by sets of 4-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the 5 % drawn by it."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
