"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that returns a DataFrame. It is
written as Parquet and read again before the next stage, so a lost executor
never repeats an earlier one. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.llm import decontamination, line_dedup, near_dedup, packing, quality
from stationpulse.llm.documents import without_repeated_rows
from stationpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    field = quality.learn_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, field).where("score >= 0.5").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document or line has, and documents of which no line is left."""
    rest = line_dedup.deduplicate_lines(docs).where("n_removed < n_lines or n_lines = 0")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is linked at a similarity of 0.8."""
    docs = without_repeated_rows(docs)
    dropped = near_dedup.near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.packed_sequences(docs, packing.ranks_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
