"""Quality rules on tokeniser fertility: public tokenisers split junk into unusually many, few or repetitive tokens.

Typical values depend on the language, so the accepted ranges (bands) are fitted on the corpus itself. They are computed
per language, or per script if the language is unknown or has too few documents, from exact histograms over all
documents that pass two basic rules. Each word is tokenised independently.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import segment_sums, segments, unique_counts
from tillhouse.llm.steps import (
    annotate,
    unpack_row_with_columns,
    row_without_text,
    stored,
)
from tillhouse.llm.vocabularies import BytePairs, SentencePieces
from tillhouse.llm.words import TokenizedTexts, as_bytes, split_words
from tillhouse.operators.joins import KeySample, lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Minimum number of documents needed to fit bands for a language or script.
MIN_GROUP_DOCUMENTS = 12
# A band extends this many spreads below and above the median. The spread is the distance to the nearer quartile,
# which is the more robust to outliers. Texts that tokenise unusually well get more tolerance than those that do badly.
SPREADS_BELOW, SPREADS_ABOVE = 6.5, 13
# Metrics are noisier for texts below this word count, so their bands widen by sqrt(STABLE_WORD_COUNT / n_words).
STABLE_WORD_COUNT = 250
ENTROPY_WINDOW_TOKENS = 100

_BINS_PER_UNIT = 2000
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _BandConfig(NamedTuple):
    """The minimum spread for a fitted band, and the fallback bounds for texts without one."""

    least_spread: float
    low: float
    high: float


_BAND_CONFIGS = {
    "chars_per_token": _BandConfig(0.025, 0.3, 8.0),
    "chars_per_piece": _BandConfig(0.025, 0.3, 8.0),
    "byte_fallback_share": _BandConfig(0.005, 0.0, 1.0),
    "token_entropy": _BandConfig(0.006, 0.4, 1.0),
}


def _count_repeated_words(codes: np.ndarray, vocab_size: int) -> int:
    """Count the words covered by trigrams that occur more than once in the text."""
    bigrams = codes[:-2] * vocab_size + codes[1:-1]
    trigrams = (
        bigrams if vocab_size**3 < 2**63 else pd.factorize(bigrams)[0]
    ) * vocab_size + codes[2:]
    values, counts = unique_counts(trigrams)
    if len(values) == len(trigrams):
        return 0
    return np.count_nonzero(
        np.convolve(counts[np.searchsorted(values, trigrams)] > 1, np.ones(3, bool))
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _detect_scripts(words: TokenizedTexts) -> list[str | None]:
    """Return each text's dominant script, such as LATIN or CJK, based on the first character of each word."""
    initials = pc.utf8_slice_codeunits(words.dictionary, 0, 1).dictionary_encode()
    scripts = [
        unicodedata.name(c, "").split(" ")[0] if c.isalpha() else ""
        for c in initials.dictionary.to_pylist()
    ]
    names, codes = np.unique(["", *scripts], return_inverse=True)
    script_ids_per_text = segments(
        codes[1:][initials.indices.to_numpy()][words.codes], words.offsets
    )
    return [
        str(names[np.bincount(ids[ids > 0], minlength=1).argmax()]) or None
        for ids in script_ids_per_text
    ]


def _relative_entropy(tokens: np.ndarray) -> float:
    """Return token entropy as a fraction of its maximum, computed per window to be independent of text length."""
    if len(tokens) < 2:
        return 0.0
    n_windows = max(len(tokens) // ENTROPY_WINDOW_TOKENS, 1)
    counts = unique_counts(
        (np.arange(len(tokens)) * n_windows // len(tokens)) << 32 | tokens
    )[1]
    return max(
        1 - counts @ np.log2(counts) / len(tokens) / np.log2(len(tokens) / n_windows),
        0.0,
    )


@dataclass(frozen=True)
class _TextMetricsCalculator:
    byte_pairs: BytePairs
    pieces: SentencePieces
    is_byte_fallback: np.ndarray

    def __call__(self, texts: pa.Array) -> list:
        words = split_words(texts)
        n_chars, n_symbols = (
            segment_sums(counts.to_numpy()[words.codes], words.offsets)
            for counts in (
                pc.utf8_length(words.dictionary),
                pc.count_substring_regex(words.dictionary, SYMBOL_PATTERN),
            )
        )
        space_prefixed = pc.binary_replace_slice(words.dictionary, 0, 0, " ")
        tokens, token_offsets = self.byte_pairs.encode_words(
            words._replace(dictionary=space_prefixed)
        )
        pieces, piece_offsets = self.pieces.encode_words(words)
        n_tokens, n_pieces = (
            np.maximum(np.diff(offsets), 1)
            for offsets in (token_offsets, piece_offsets)
        )
        return [
            np.diff(words.offsets),
            n_chars,
            n_symbols,
            [_count_duplicate_lines(text) for text in as_bytes(texts)],
            [
                _count_repeated_words(codes, len(words.dictionary))
                for codes in segments(words.codes, words.offsets)
            ],
            n_chars / n_tokens,
            n_chars / n_pieces,
            segment_sums(self.is_byte_fallback[pieces], piece_offsets) / n_pieces,
            [
                _relative_entropy(doc_tokens)
                for doc_tokens in segments(tokens, token_offsets)
            ],
            _detect_scripts(words),
        ]


def _fit_bands(metrics: DataFrame) -> DataFrame:
    """Return each `group` with enough documents and its `bands`, a map from metric name to `median` and `spread`."""
    bins = F.create_map(
        *(
            arg
            for name in _BAND_CONFIGS
            for arg in (F.lit(name), F.round(F.col(name) * _BINS_PER_UNIT))
        )
    )
    grouped = metrics.where(~F.col("base_failed")).withColumn(
        "group", F.explode(F.array("language", "writing"))
    )
    binned = grouped.where(F.isnotnull("group")).select(
        "group", F.explode(bins).alias("measure", "bin")
    )
    histogram = binned.groupBy("group", "measure", "bin").count()
    window = Window.partitionBy("group", "measure")
    cumulative_share = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(
        window
    )
    q1, median, q3 = (
        F.min(F.when(F.col("reached") >= quantile, F.col("bin"))) / _BINS_PER_UNIT
        for quantile in (0.25, 0.5, 0.75)
    )
    band = F.struct(
        median.alias("median"), F.least(median - q1, q3 - median).alias("spread")
    )
    bands = histogram.withColumn("reached", cumulative_share).groupBy(
        "group", "measure"
    )
    bands = bands.agg(band.alias("band"), F.sum("count").alias("documents"))
    bands = bands.where(F.col("documents") >= MIN_GROUP_DOCUMENTS).groupBy("group")
    return stored(
        bands.agg(
            F.map_from_entries(F.collect_list(F.struct("measure", "band"))).alias(
                "bands"
            )
        )
    )


def _is_outlier(measure: str) -> Column:
    fitted_band = F.coalesce("language_bands", "writing_bands")[measure]
    config = _BAND_CONFIGS[measure]
    scale_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(STABLE_WORD_COUNT), "n_words"), F.lit(1))
    )
    spread = (
        F.greatest(fitted_band["spread"], F.lit(config.least_spread)) * scale_factor
    )
    is_in_band = ((F.col(measure) - fitted_band["median"]) / spread).between(
        -SPREADS_BELOW, SPREADS_ABOVE
    )
    return ~F.coalesce(is_in_band, F.col(measure).between(config.low, config.high))


def check_fertility(
    docs: DataFrame, bpe_vocab: BytePairs, sp_vocab: SentencePieces, language: Column
) -> DataFrame:
    """Return every row with `text` dropped and the following quality columns added, replacing any of the same name.

    Counts: `n_words`; `word_chars`; `n_symbols`; `n_dup_lines`, the non-blank lines that duplicate an earlier line; and
    `n_repeat_words`, the words in repeated trigrams. `base_failed` flags texts with too few words or too many
    repeated words. Metrics: `chars_per_token` and `token_entropy` use the BPE vocabulary, and `chars_per_piece` and
    `byte_fallback_share` use the SentencePiece vocabulary. `outside_bands` lists the outlier metrics, and `kept` is
    true if the row passes the basic rules and has no outliers.

    A null text has no words, so it fails with all counts and metrics 0 and a null `script`. A null `language` falls
    back to the script's bands, and rare scripts fall back to wide fixed bounds. Rows are not deduplicated.
    """
    ddl = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in _BAND_CONFIGS),
            "script string",
        ]
    )
    rows = docs.select(
        row_without_text(), "text", language.cast("string").alias("language")
    )
    metrics = annotate(
        rows,
        _TextMetricsCalculator(bpe_vocab, sp_vocab, sp_vocab.byte_fallbacks()),
        ddl,
        keep_text=False,
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    derived_columns = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words),
        "language": F.concat("script", F.lit("/"), "language"),
        "writing": F.col("script"),
    }
    metrics = stored(metrics.withColumns(derived_columns))

    bands = _fit_bands(metrics)
    with_bands = metrics
    key_sample = KeySample(metrics, "language", "writing")
    for join_key in ("language", "writing"):
        with_bands = lookup_join(
            with_bands, bands.toDF(join_key, f"{join_key}_bands"), join_key, key_sample
        )
    outlier_metrics = F.array_compact(
        F.array(*(F.when(_is_outlier(name), name) for name in _BAND_CONFIGS))
    )
    result = with_bands.withColumn("outside_bands", outlier_metrics)
    result = result.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outside_bands") == 0)
    )
    return unpack_row_with_columns(
        result,
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *_BAND_CONFIGS,
        "outside_bands",
    ).drop("text")
