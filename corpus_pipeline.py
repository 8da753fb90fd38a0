"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes the session, the documents that its predecessor kept, and the folder with the
other input tables. All but the last return documents with the columns that they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import contamination, line_dedup, near_duplicates, packing, quality
from clickwise.llm.text_arrays import unused_name
from clickwise.workspace import new_run_dir, write_and_reload


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its cut."""
    return quality.keep_good_documents(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated line, and drop documents that have nothing else to say."""
    total, removed = (unused_name(c, docs.columns) for c in ("n_lines", "n_removed"))
    changed = line_dedup.drop_repeated_lines(docs, (total, removed))
    changed = changed.filter((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(removed) == 0, F.col("n_chars")).otherwise(F.length("text")))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("good_quality", good_quality),
    ("unique_lines", unique_lines),
    ("one_of_each_group", one_of_each_group),
    ("no_benchmark_items", no_benchmark_items),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each result is stored before the next stage reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), os.path.join(folder, name))
    return docs
