"""Reading the stored input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
RUSH_LINES = "rush_lines"
CLICK_EVENTS = "click_events"
PAGE_CATEGORIES = "page_categories"
ACCOUNT_REVIEWS = "account_reviews"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOG_LINES)


def click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CLICK_EVENTS)


def page_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAGE_CATEGORIES)


def account_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACCOUNT_REVIEWS)
