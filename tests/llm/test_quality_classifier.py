"""Tests for the quality classifier. All low-quality text, toxic text and sites are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm.quality_classifier import (
    fit_classifier,
    keep_good_documents,
    score_quality,
)
from tillhouse.llm.site_priors import SitePriors, parse_site

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def _generate_document_text(seed: int) -> str:
    """Generate text based on `seed % 5`: low-quality for 0 and 1, toxic for 2, and clean otherwise."""
    text = generate_text(seed, 60 + seed % 200)
    low_quality_texts = text.replace(" ", "### "), " ".join(
        word for word in text.split()[:12] for _ in range(9)
    )
    return (
        *low_quality_texts,
        f"{text} grokk{seed % 7} {generate_text(-seed, 9)}",
        text,
        text,
    )[seed % 5]


def _null_site_columns():
    return F.lit(None), F.lit(None)


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(seed, int(seed % 5 > 1), int(seed % 5 == 2)) for seed in range(400)]
    labels += [(3, None, None), (4, 1, 0), (None, 0, 0), (900, 0, None), (5000, 1, 0)]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((seed, _generate_document_text(seed)) for seed in range(400)),
        ],
    )
    return fit_classifier(
        docs_df, create_df(spark, LABELS_SCHEMA, labels).coalesce(1), sample_size=300
    )


def test_drops_held_out_low_quality_and_toxic_documents_and_preserves_others(
    spark, classifier
):
    held_out_rows = [
        (seed, _generate_document_text(seed)) for seed in range(1000, 1100)
    ]
    edge_cases = [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[4:9], EDGE_CASE_ROWS[-1]]
    filtered_df = keep_good_documents(
        documents(spark, held_out_rows + edge_cases, "kept", "junk", "row"),
        classifier,
        *_null_site_columns(),
    )
    expected = [row for row in held_out_rows if row[0] % 5 > 2] + [
        row for row in edge_cases if (row[1] or "").strip()
    ]
    assert_same_rows(
        filtered_df.collect(), [(*row, *["theirs"] * 3) for row in expected]
    )


def test_same_text_scores_lower_on_low_quality_site(spark, classifier):
    rows = [
        (
            f"https://{'bad' if seed % 5 < 2 else 'good'}.example/a/{seed}",
            _generate_document_text(seed),
        )
        for seed in range(100)
    ]
    rows += [
        (f"http://WWW.{host}.example/a/", "ther anst### ouly")
        for host in ("bad", "new", "good")
    ]
    docs_df = create_df(spark, "url string, text string", rows).coalesce(2)
    scores_by_url = {
        row.url: row
        for row in score_quality(
            docs_df, classifier, *parse_site(F.col("url"))
        ).collect()
    }
    bad_site, new_site, good_site = (scores_by_url[url] for url, _ in rows[-3:])
    assert bad_site.quality_score < new_site.quality_score < good_site.quality_score
    assert [
        row.site_quality for row in (bad_site, new_site, good_site)
    ] == pytest.approx([0, 0.6, 1], abs=0.05)


def test_sparse_site_priors_shrink_toward_parent(spark):
    rates = {f"host{number}": 0.1 + 0.05 * number for number in range(9)}
    rows = [
        (host, f"{host}/{n % 2}", float(n // 2 < 100 * rate))
        for host, rate in rates.items()
        for n in range(200)
    ]
    rows += [("host0", "host0/sparse", 1.0)] * 2 + [("sparse", "sparse/0", 1.0)] * 2
    rows = create_df(spark, "host string, site string, flaw double", rows).coalesce(2)
    site_priors = SitePriors(rows, ["flaw"])
    prior_by_site = dict(
        site_priors.with_site_totals(rows)
        .groupBy("site")
        .agg(F.avg(site_priors.prior("flaw")))
        .collect()
    )
    assert [
        prior_by_site[site] for site in ("host0/0", "host8/1", "host0/sparse")
    ] == pytest.approx([0.1, 0.5, 0.1], abs=0.03)
    assert 0.3 < prior_by_site["sparse/0"] < 0.4
    assert site_priors.host_strength["flaw"] == pytest.approx(
        0.3 * 0.7 / 0.01875 - 1, rel=0.2
    )


def test_untrained_classifier_keeps_all_non_blank_texts(spark):
    untrained_classifier = fit_classifier(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    scored_df = score_quality(
        documents(spark, [(1, "###"), (2, None)]),
        untrained_classifier,
        *_null_site_columns(),
        keep_text=False,
    )
    assert sorted(scored_df.select("doc_id", "kept").collect()) == [
        (1, True),
        (2, False),
    ]
    assert (
        score_quality(
            documents(spark, []), untrained_classifier, *_null_site_columns()
        ).collect()
        == []
    )
