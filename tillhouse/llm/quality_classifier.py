"""Score document quality and toxicity from the text and its source site.

A classifier (`text_classifier`) scores the text for each flaw: junk and toxicity. The rate of that flaw among other
documents with the same host and path (`site_priors`) is the prior, and Bayes' rule combines the two.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.site_priors import SitePriors
from tillhouse.llm.steps import (
    annotate,
    unpack_row_with_columns,
    stored,
    summarize_slices,
    whole_row,
)
from tillhouse.llm.text_classifier import (
    TOKEN_HASH_BUCKETS,
    TokenStats,
    LogisticModel,
    extract_features,
    fit_logistic_regression,
)
from tillhouse.operators.sizing import spread
from tillhouse.sources.scratch import scratch_scope

FLAWS = ("junk", "toxic")
TRAINING_SAMPLE_SIZE = 20_000

_SCORE_COLUMNS = ("quality_score", "toxic_score", "site_quality", "kept")
_PROBABILITY_SCHEMA = ", ".join(f"{flaw} double" for flaw in FLAWS)
_EPSILON = 1e-9


@dataclass(frozen=True)
class FlawClassifier:
    """Token statistics and a logistic model per flaw. Flaws with no positive training examples have no model."""

    cues: dict[str, TokenStats]
    regressions: dict[str, LogisticModel]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        """Predict the probability of each flaw for each text, assuming the training base rate."""
        shape_features, token_buckets = extract_features(texts)
        probs = {flaw: np.zeros(len(texts)) for flaw in FLAWS}
        for flaw, model in self.regressions.items():
            features = np.hstack(
                [
                    shape_features,
                    [self.cues[flaw].strongest(buckets) for buckets in token_buckets],
                ]
            )
            probs[flaw] = 0.5 + 0.5 * np.tanh(model.log_odds(features) / 2)
        return list(probs.values())


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts, each with a `draw` hash and a nullable 0-1 soft label per flaw."""
    targets_df = labels.groupBy("doc_id").agg(
        (1 - F.avg("quality")).alias("junk"), F.avg("toxic").alias("toxic")
    )
    targets_df = targets_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = bounded_sample(
        stored(targets_df.withColumn("draw", F.xxhash64("doc_id"))), sample_size
    ).drop("draw")
    labelled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy(F.xxhash64("text").alias("draw"))
    )
    labelled_df = stored(
        labelled_df.agg(
            F.first("text").alias("text"), *(F.avg(flaw).alias(flaw) for flaw in FLAWS)
        )
    )
    # doc_id may not be unique, so the join can fan out and the limit must be reapplied.
    max_hash = (
        labelled_df.select("draw")
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return spread(labelled_df).where(F.col("draw") <= F.lit(max_hash))


def _count_cues(batch: pa.RecordBatch) -> list:
    token_buckets = extract_features(batch["text"])[1]
    unique_buckets, codes = np.unique(
        np.concatenate(token_buckets), return_inverse=True
    )
    columns = [unique_buckets]
    for flaw in FLAWS:
        targets = np.repeat(
            batch[flaw].to_numpy(zero_copy_only=False),
            [len(buckets) for buckets in token_buckets],
        )
        columns += [
            np.bincount(codes, np.nan_to_num(targets)),
            np.bincount(codes, ~np.isnan(targets)),
        ]
    return columns


def _fit_cues(train_df: DataFrame) -> dict[str, TokenStats]:
    schema = "bucket int, " + ", ".join(
        f"{flaw} double, judged_{flaw} double" for flaw in FLAWS
    )
    counts = summarize_slices(train_df, _count_cues, schema)
    counts = counts.groupBy("bucket").agg(
        *(F.sum(name).cast("float").alias(name) for name in counts.columns[1:])
    )
    counts = counts.toArrow()
    base_rates = train_df.agg(
        *(
            (F.coalesce(F.sum(flaw), F.lit(0)) + 0.5) / (F.count(flaw) + 1)
            for flaw in FLAWS
        )
    ).first()

    def to_dense(name: str) -> np.ndarray:
        return np.bincount(
            counts["bucket"].to_numpy(), counts[name].to_numpy(), TOKEN_HASH_BUCKETS
        ).astype(np.float32)

    return {
        flaw: TokenStats(to_dense(flaw), to_dense(f"judged_{flaw}"), rate)
        for flaw, rate in zip(FLAWS, base_rates)
    }


def _extract_training_features(
    cues: dict[str, TokenStats], batch: pa.RecordBatch
) -> list:
    shape_features, token_buckets = extract_features(batch["text"])
    columns = [batch["draw"]]
    for flaw in FLAWS:
        token_features = list(
            map(cues[flaw].strongest, token_buckets, batch[flaw].to_pylist())
        )
        columns += [batch[flaw], list(np.hstack([shape_features, token_features]))]
    return columns


def fit_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = TRAINING_SAMPLE_SIZE
) -> FlawClassifier:
    """Fit a classifier on up to `sample_size` documents, using `doc_id`, `quality` and `toxic` from `labels`.

    Conflicting labels are averaged and null labels are ignored.
    """
    schema = "draw long, " + ", ".join(
        f"{flaw} double, {flaw}_features array<double>" for flaw in FLAWS
    )
    with scratch_scope():
        train_df = _sample_training_texts(docs, labels, sample_size)
        token_stats = _fit_cues(train_df)
        table = (
            summarize_slices(
                train_df, partial(_extract_training_features, token_stats), schema
            )
            .toArrow()
            .sort_by("draw")
        )
    models = {}
    for flaw in FLAWS:
        labelled = table.filter(table[flaw].is_valid())
        if (targets := labelled[flaw].to_numpy()).any():
            models[flaw] = fit_logistic_regression(
                np.stack(labelled[f"{flaw}_features"].to_numpy()), targets
            )
    return FlawClassifier(token_stats, models)


def _odds(probability: Column) -> Column:
    return (probability + _EPSILON) / (1 - probability + _EPSILON)


def _score_documents(
    docs: DataFrame, row: Column, classifier: FlawClassifier, host: Column, path: Column
) -> DataFrame:
    """Return each document's `row` struct and scores. Texts are classified twice to avoid storing or shuffling them."""
    host, path = (F.coalesce(part.cast("string"), F.lit("")) for part in (host, path))
    df = docs.select(
        row,
        "text",
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, path).alias("site"),
    )
    classify = partial(
        annotate,
        measure=classifier.probabilities,
        ddl=_PROBABILITY_SCHEMA,
        keep_text=False,
    )
    site_priors = SitePriors(classify(df.drop("row")), FLAWS)
    has_words = F.coalesce("text", F.lit("")).rlike(r"\S")
    df = classify(site_priors.with_site_totals(df).withColumn("has_words", has_words))

    def compute_posterior(flaw: str) -> Column:
        odds = (
            _odds(F.col(flaw))
            * _odds(site_priors.prior(flaw))
            / _odds(F.lit(classifier.cues[flaw].base_rate))
        )
        return odds / (1 + odds)

    quality = F.when(F.col("has_words"), 1 - compute_posterior("junk")).otherwise(0.0)
    scores = quality, compute_posterior("toxic"), 1 - site_priors.prior("junk")
    scored_df = df.select(
        "row", *(score.alias(name) for score, name in zip(scores, _SCORE_COLUMNS))
    )
    return scored_df.withColumn(
        "kept", (F.col("quality_score") >= 0.5) & (F.col("toxic_score") <= 0.5)
    )


def score_quality(
    docs: DataFrame,
    classifier: FlawClassifier,
    host: Column,
    path: Column,
    keep_text: bool = True,
) -> DataFrame:
    """Add four quality columns, replacing any existing columns with the same names.

    `quality_score` and `toxic_score` are the posterior probabilities that the text is not junk and that it is toxic.
    `site_quality` is the prior for `quality_score`. `kept` is true unless either flaw has a probability above 0.5.

    `host` and `path` identify the site; `parse_site` extracts them from a URL. Nulls are treated as empty strings.
    Null or blank texts have quality 0. Flaws absent from the training data are never detected. Duplicate rows
    each count toward their site's prior.
    """
    row = whole_row() if keep_text else F.struct("*").dropFields("text").alias("row")
    return unpack_row_with_columns(
        _score_documents(docs, row, classifier, host, path), *_SCORE_COLUMNS
    )


def keep_good_documents(
    docs: DataFrame, classifier: FlawClassifier, host: Column, path: Column
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `kept`, leaving their columns unchanged."""
    return (
        _score_documents(docs, whole_row(), classifier, host, path)
        .where("kept")
        .select("row.*")
    )
