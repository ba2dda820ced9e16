"""One query per corpus operator over the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (line_frequency, line_windows, near_duplicates, ordered_packing, packing, quality_trees,
                          repeated_strings, secrets, string_tiling, token_alignment, url_templates, vector_codes, warc)
from shoplake.llm.tables import table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed into sequences of 4096."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a similarity of 0.85 or more on three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), k=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_trees.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels")).drop("row_key")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random tokens in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return string_tiling.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the archives that it was written to."""
    return warc.archive_round_trip(table(spark, folder, "pages")).drop("payload")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return line_frequency.judge(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that occur before."""
    return line_windows.remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 bytes that occur twice."""
    kept = repeated_strings.remove_repeats(table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in order, cut into sequences of 2048 where it costs least."""
    return ordered_packing.pack_in_order(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codes of a byte, with its error and the codebooks' digest."""
    coded, codebooks = vector_codes.compress(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER),
                                         text=False)
    return found.withColumnRenamed("groups", "groups_sha256")
