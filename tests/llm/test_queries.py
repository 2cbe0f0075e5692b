"""Tests that run the LLM jobs on the sample corpus."""

import hashlib
import zlib

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.brute_force import remove_repeated_substrings
from tillhouse.llm import queries, sql
from tillhouse.llm.__main__ import main
from tillhouse.llm.pii.patterns import find_pattern_spans
from tillhouse.llm.tables import read_benchmark, read_documents, read_labels


@pytest.fixture(scope="module")
def data(shop_data):
    return shop_data("sf0.001")


@pytest.fixture(scope="module")
def docs(spark, data):
    return {row.doc_id: row for row in read_documents(spark, data).collect()}


def test_near_duplicates_match_reference_sql(spark, data):
    assert_matches_sql(
        queries.near_duplicate_components(spark, data),
        sql.NEAR_DUPLICATE_COMPONENTS,
        data,
    )


def test_fertility_counts_match_reference_sql_and_thresholds_predict_quality(
    spark, data
):
    fertility_df = queries.fertility_rules(spark, data)
    assert_matches_sql(
        fertility_df.select(fertility_df.columns[:7]), sql.WORD_AND_REPEAT_COUNTS, data
    )
    labelled_rows = (
        fertility_df.where("NOT base_failed")
        .join(read_labels(spark, data), "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in labelled_rows) > 0.95 * len(
        labelled_rows
    )


def test_repeated_passages_match_brute_force(spark, data, docs):
    expected = remove_repeated_substrings(
        [(doc_id, row.text) for doc_id, row in docs.items()]
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert_same_rows(queries.repeated_passages(spark, data).collect(), expected)


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, data, docs
):
    benchmark_items = [row.text for row in read_benchmark(spark, data).collect()]
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data)
        .where("contaminated")
        .collect()
    }
    assert (
        contaminated_ids
        == {
            doc_id
            for doc_id, row in docs.items()
            if any(item in row.text for item in benchmark_items)
        }
        != set()
    )


def test_identifies_language_of_held_out_documents(spark, data, docs):
    held_out_rows = queries.document_languages(spark, data).where("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(
        row.lang_pred == docs[row.doc_id].lang for row in held_out_rows
    ) > 0.97 * len(held_out_rows)


def test_personal_data_includes_every_pattern_match(spark, data, docs):
    for row in queries.personal_data(spark, data).collect():
        pattern_spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in find_pattern_spans(docs[row.doc_id].text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(pattern_spans)
        assert [
            span for span in row.spans.split(",") if span in pattern_spans
        ] == pattern_spans
        assert not row.spans or any(map(str.isdigit, docs[row.doc_id].text))


def test_context_model_outperforms_unigram_baseline_on_held_out_documents(spark, data):
    held_out_rows = (
        queries.language_model_scores(spark, data).where("held_out").collect()
    )
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_keeps_clean_documents_and_drops_low_quality_documents(spark, data):
    labelled_rows = (
        queries.document_quality(spark, data)
        .join(read_labels(spark, data), "doc_id")
        .where("toxic = 0")
        .collect()
    )
    assert sum(row.kept == row.quality for row in labelled_rows) > 0.95 * len(
        labelled_rows
    )


def test_packing_runs_from_the_command_line(spark, data, docs, tmp_path):
    main(["packed_sequences", data, str(tmp_path / "pieces")])
    assert {
        row.doc_id for row in spark.read.parquet(str(tmp_path / "pieces")).collect()
    } == docs.keys()
