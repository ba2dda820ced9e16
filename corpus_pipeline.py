"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept, as a table in the shared folder.
Documents go or lose text; none is changed otherwise until the last stage
turns them into placed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.line_windows import remove_repeated_lines
from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.packing import pack
from shoplake.llm.quality_trees import score_quality
from shoplake.llm.queries import tokenizer_file
from shoplake.llm.string_tiling import find_leaks
from shoplake.llm.tables import row_key, stored, table

KEY = "_row_key"


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key isn't in the only column of ``keys``."""
    return docs.withColumn(KEY, row_key()).join(keys.toDF(KEY), KEY, "left_anti").drop(KEY)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return without(docs, score_quality(docs, table(spark, folder, "labels")).where("predicted = 0").select("row_key"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur before; one that has nothing else goes."""
    left = remove_repeated_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    gone = near_duplicates(keyed).where("NOT kept").select("doc_id")
    return docs.withColumn(KEY, row_key()).join(gone.toDF(KEY), KEY, "left_anti").dropDuplicates([KEY]).drop(KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    return without(docs, find_leaks(keyed, table(spark, folder, "benchmark")).select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, placed into sequences of 4096."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` of ``folder`` through all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
