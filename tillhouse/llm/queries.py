"""Jobs that run the corpus operators on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.fertility import check_fertility
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.language_id import fit_profiles
from tillhouse.llm.lm_scoring import fit_language_model, score_texts
from tillhouse.llm.packing import pack_texts
from tillhouse.llm.pii.detection import find_personal_data, fit_tagger
from tillhouse.llm.quality_classifier import fit_classifier, score_quality
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    document_host_and_path,
)
from tillhouse.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    BytePairs,
    SentencePieces,
    vocabulary_path,
)
from tillhouse.operators.sizing import spread

END_OF_DOCUMENT_ID = 0
MIN_CUT_TOKENS = 8
# Below this size, a single task is faster and packs sequences more tightly.
MIN_PARALLEL_BYTES = 4 << 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_documents(spark, data_dir), MIN_PARALLEL_BYTES)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a SHA-256 digest of the regex matches."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, fit_tagger(docs), keep_text=False).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        F.sha2(_listed(pattern_spans), 256).alias("base_sha256"),
        _listed(F.col("pii")).alias("spans"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk with a checksum of its `ids`."""
    vocabulary = BytePairs(vocabulary_path(BYTE_BPE_FILE, tokenizer_dir))
    chunks_df = pack_texts(docs, vocabulary, END_OF_DOCUMENT_ID, min_cut=MIN_CUT_TOKENS)
    return chunks_df.select(
        *chunks_df.columns[:3],
        F.crc32("ids").alias("ids_crc32"),
        *chunks_df.columns[3:],
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences packed to reduce padding."""
    return pack_documents(_documents(spark, data_dir)).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity using its text and the prior for its source."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "lang", "text")
    classifier = fit_classifier(docs, read_labels(spark, data_dir))
    return score_quality(docs, classifier, *document_host_and_path(), keep_text=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = _documents(spark, data_dir).select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "text", "lang"
    )
    return fit_profiles(docs.where(~F.col("held_out"))).identify(
        docs.drop("lang"), keep_text=False
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a seventh of the documents from training."""
    docs = _documents(spark, data_dir).select(
        "doc_id", _in_fold(2, 7).alias("held_out"), "text"
    )
    return score_texts(docs, fit_language_model(docs.where(~F.col("held_out"))))


def fertility_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Reject documents that are short, repetitive or token fertility outliers for their language."""
    bpe_vocab = BytePairs(vocabulary_path(BYTE_BPE_FILE, tokenizer_dir))
    sentencepiece_vocab = SentencePieces(
        vocabulary_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    docs = _documents(spark, data_dir).select("doc_id", "lang", "text")
    return check_fertility(docs, bpe_vocab, sentencepiece_vocab, F.col("lang")).drop(
        "lang"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using 80% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50 or more bytes and report per-document counts and a digest of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark passage, if any, each document contains."""
    return find_contamination(
        _documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


JOBS = {
    job.__name__: job
    for job in (
        personal_data,
        packed_sequences,
        document_quality,
        document_languages,
        language_model_scores,
        fertility_rules,
        near_duplicate_components,
        repeated_passages,
        benchmark_contamination,
    )
}
