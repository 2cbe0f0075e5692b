"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The power of amnesia", 1996).

The alphabet consists of the frequent words, one symbol for all rare words, and an end-of-text symbol that also precedes
the first word. A context is retained only if its next-symbol distribution diverges significantly from its suffix's,
or if it is the suffix of a retained context. Each symbol is predicted from the longest retained suffix of its history.

The tree is stored as one Spark table per level. Level n lists the frequent n-grams. Each has an ID (`number`) and a
`key`: the ID of its first n - 1 symbols in the previous level, times the tree's size, plus its last symbol.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import stored
from tillhouse.operators.joins import lookup_join

END, RARE, FIRST_WORD = 0, 1, 2
# A context's counts are smoothed with this many pseudocounts from its suffix's distribution.
SMOOTHING_PSEUDOCOUNT = 20.0

_EPSILON = 1e-12


class SuffixTree(NamedTuple):
    """A fitted tree. `size` exceeds every symbol ID; `levels` comes from `compute_level_weights`, unigrams first."""

    size: int
    levels: tuple[DataFrame, ...]


def build_root_level(
    vocabulary: DataFrame, n_tokens: int, n_distinct: int
) -> DataFrame:
    """Build the unigram level with add-one smoothing, reserving one extra vocabulary entry for unseen words."""
    unseen = vocabulary.sparkSession.range(0, 1, 1, 1).select(F.lit(RARE), F.lit(0))
    symbols = (
        vocabulary.select(F.col("symbol").alias("key"), "n")
        .union(unseen)
        .groupBy("key")
    )
    symbols = symbols.agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") + 1) / (n_tokens + n_distinct + 1)).alias("probability"),
    )
    relative_freq = F.col("n") / max(n_tokens, 1)
    return symbols.withColumns(
        {
            "number": F.col("key"),
            "suffix": F.lit(0).cast("long"),
            "share": relative_freq,
        }
    )


def build_next_level(
    prev_level: DataFrame, counts: DataFrame, alphabet_size: int
) -> DataFrame:
    """Build a level from n-gram counts, adding the IDs of each n-gram's `context` and `suffix` in the previous level.

    `share` and `probability` are the empirical and smoothed probabilities of the last symbol given its context.
    """
    contexts = prev_level.select("number", "n", "suffix").toDF(
        "context", "seen", "context_suffix"
    )
    suffixes = prev_level.select("key", "number", "share", "probability")
    ngrams = lookup_join(
        counts.withColumn("context", F.expr(f"key div {alphabet_size}")),
        contexts,
        "context",
    )
    ngrams = ngrams.withColumn(
        "suffix_key",
        F.col("context_suffix") * alphabet_size + F.col("key") % alphabet_size,
    )
    ngrams = lookup_join(
        ngrams,
        suffixes.toDF("suffix_key", "suffix", "suffix_share", "inherited"),
        "suffix_key",
    )
    probability = (F.col("n") + SMOOTHING_PSEUDOCOUNT * F.col("inherited")) / (
        F.col("seen") + SMOOTHING_PSEUDOCOUNT
    )
    return ngrams.drop("suffix_key").withColumns(
        {"share": F.col("n") / F.col("seen"), "probability": probability}
    )


def _prune_contexts(level: DataFrame, child_contexts: DataFrame | None) -> DataFrame:
    """Return each `context` that is significant or is the suffix of a retained child context, with its `backoff`.

    A context is significant if its log-likelihood gain over its suffix exceeds the Bayesian information
    criterion (BIC) penalty for its parameters.
    """
    n, n_context = F.col("n"), F.col("seen")
    n_unlisted = n_context - F.sum(n)
    expected = n_context * F.col("suffix_share")
    backoff = (
        n_unlisted / F.greatest(1 - F.sum("inherited"), F.lit(_EPSILON))
        + SMOOTHING_PSEUDOCOUNT
    ) / (n_context + SMOOTHING_PSEUDOCOUNT)
    divergence = n_unlisted * F.log(
        F.greatest(n_unlisted, F.lit(1))
        / F.greatest(n_context - F.sum(expected), F.lit(_EPSILON))
    )
    divergence += F.sum(n * F.log(n / expected))
    passes_bic = divergence > (F.count("*") + 1) / 2 * F.log(n_context)
    contexts = level.groupBy("context", "context_suffix", "seen").agg(
        backoff.alias("backoff"), passes_bic.alias("passes")
    )
    if child_contexts is None:
        return contexts.where("passes")
    parents = child_contexts.select(
        F.col("context_suffix").alias("context"), F.lit(True).alias("is_needed")
    ).distinct()
    return contexts.join(parents, "context", "left").where(
        F.col("passes") | F.col("is_needed")
    )


def compute_level_weights(levels: Sequence[DataFrame]) -> list[DataFrame]:
    """Return one DataFrame per level with each n-gram's `key`, `number`, `probability`, `backoff` and `weight`.

    Only a retained context has a `backoff`, which scales its suffix's probability for any symbol not listed after it.
    `weight` is the log10 of that factor, plus the n-gram's log10 gain over backing off if its context is retained.
    Retained contexts are suffix-closed, so the weights of all n-grams in a text sum to the log10 likelihood ratio
    of the full model (longest retained suffixes) to the unigram model.
    """
    weighted_levels = []
    retained_contexts = None
    null_double = F.lit(None).cast("double")
    for depth, level in reversed(list(enumerate(levels))):
        if retained_contexts is None:
            ngrams = level.withColumn("backoff", null_double)
        else:
            ngrams = level.join(
                retained_contexts.select(F.col("context").alias("number"), "backoff"),
                "number",
                "left",
            )
        gain = null_double
        if depth:
            retained_contexts = stored(_prune_contexts(level, retained_contexts))
            ngrams = lookup_join(
                ngrams,
                retained_contexts.select(
                    "context", F.col("backoff").alias("context_backoff")
                ),
                "context",
            )
            gain = F.col("probability") / (
                F.col("inherited") * F.col("context_backoff")
            )
        weight = F.log10(F.coalesce(gain, F.lit(1)) * F.coalesce("backoff", F.lit(1)))
        weighted_levels.insert(
            0,
            ngrams.select(
                "key", "number", "probability", "backoff", weight.alias("weight")
            ),
        )
    return weighted_levels
