"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the labels and the
benchmark. Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.pii.detection import fit_tagger, redact
from tillhouse.llm.quality_classifier import fit_classifier, keep_good_documents
from tillhouse.llm.queries import MIN_PARALLEL_BYTES, pack_documents
from tillhouse.llm.steps import stored
from tillhouse.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    document_host_and_path,
)
from tillhouse.operators.sizing import spread
from tillhouse.sources.scratch import release_scratch_tables, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive and empty documents. Without labels, only documents with no words are dropped."""
    return keep_good_documents(
        docs,
        fit_classifier(docs, read_labels(spark, sf_dir)),
        *document_host_and_path()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return redact(docs, fit_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk with its IDs and its position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet for the next stage, then its upstream scratch tables are released.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(
                stored(stage(spark, spread(docs, MIN_PARALLEL_BYTES), sf_dir))
            )
        release_scratch_tables(previous_docs)
    return docs
