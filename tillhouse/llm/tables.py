"""Readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.site_priors import parse_site
from tillhouse.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_host_and_path() -> tuple[Column, Column]:
    """Return the host and path parsed from `source`, falling back to `source` and `lang` if it is not a URL."""
    host, path = parse_site(F.col("source"))
    return F.coalesce(host, "source"), F.when(host.isNull(), F.col("lang")).otherwise(
        path
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and the 0/1 columns `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the completed chat messages: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
