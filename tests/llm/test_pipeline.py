"""Tests for the corpus pipeline. All documents, including low-quality text and PII, are synthetic."""

from pathlib import Path

import corpus_pipeline
from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, replace_words, generate_text
from tillhouse.sources.scratch import get_checkpoint_folder

BENCHMARK_ITEM = generate_text(1, 30, "south")
CLEAN_DOCS = [(seed, generate_text(seed, 100 + 5 * seed)) for seed in range(40)]
JUNK_DOCS = [(seed, generate_text(seed).replace(" ", " | ")) for seed in range(40, 60)]


def _folder(spark, path, texts, labels=(), benchmark_items=()) -> str:
    document_rows = [
        (doc_id, text, None, "site", len(text or ""), "theirs")
        for doc_id, text in texts
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long, row string",
            document_rows,
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": ("item_id long, text string", benchmark_items),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).coalesce(2).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    duplicates = [
        (70, CLEAN_DOCS[0][1]),
        (71, replace_words(CLEAN_DOCS[1][1], 50)),
        CLEAN_DOCS[2],
        (None, CLEAN_DOCS[3][1]),
    ]
    contaminated_doc = (72, f"{generate_text(72)} {BENCHMARK_ITEM}")
    pii_doc = (None, f"{generate_text(73)} ada@post.example {generate_text(74)}")
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(0, 60, 2)]
    input_dir = _folder(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *duplicates,
            contaminated_doc,
            pii_doc,
            *EDGE_CASE_ROWS[:3],
        ],
        labels,
        [(1, BENCHMARK_ITEM)],
    )
    stage_outputs = []
    original_stored = corpus_pipeline.stored

    def stored_spy(stage_df):
        stored_df = original_stored(stage_df)
        stage_outputs.append(stored_df.collect())
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "stored", stored_spy)
    checkpoints_before = set(Path(get_checkpoint_folder(spark)).iterdir())
    chunks = corpus_pipeline.run(spark, input_dir).collect()
    assert (
        len(set(Path(get_checkpoint_folder(spark)).iterdir()) - checkpoints_before) == 1
    )
    redacted_doc = (None, pii_doc[1].replace("ada@post.example", "<EMAIL>"))
    for output, extra_docs in zip(
        stage_outputs,
        (
            [*duplicates, contaminated_doc, pii_doc],
            [contaminated_doc, pii_doc],
            [pii_doc],
            [redacted_doc],
        ),
    ):
        assert_same_rows(
            output,
            [
                (*row, None, "site", len(row[1]), "theirs")
                for row in CLEAN_DOCS + extra_docs
            ],
        )
    assert {chunk.doc_id for chunk in chunks} == {None, *range(40)}
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).collect() == []
