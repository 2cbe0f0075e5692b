"""Identify languages by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent character n-grams. Each text is assigned the language whose profile has the
smallest out-of-place distance to its own: the sum of the rank differences of the text's n-grams, with the
maximum penalty for each n-gram missing from the language's profile.
"""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, segments, unique_counts
from tillhouse.llm.steps import annotate, stored, summarize_slices
from tillhouse.llm.words import as_strings, code_points, split_words
from tillhouse.sources.scratch import release_scratch_tables

UNDETERMINED = "und"
# All profiles are serialized with each task, so the number of languages is capped.
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
# The number of code points plus one. N-grams of up to three characters get exact IDs; longer ones are hashed.
_RADIX = 0x110001


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the text's lowercased code points, replacing anything but letters and marks with a space."""
    points = code_points(text)
    translation_table = np.full(points.max(initial=0) + 1, _SPACE, np.int64)
    for point in np.flatnonzero(np.bincount(points)).tolist():
        if unicodedata.category(chr(point))[0] in "LM":
            translation_table[point] = ord(chr(point).lower()[0])
    return translation_table[points]


def _extract_ngrams(
    chars: np.ndarray, longest: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, return the n-gram at every position and a mask of those within a single space-padded word."""
    is_letter = chars != _SPACE
    by_length = [(chars, is_letter)]
    ngrams = chars
    in_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, longest):
        ngrams = ngrams[:-1] * _RADIX + chars[offset:]
        by_length.append((ngrams, in_word))
        in_word = in_word[:-1] & is_letter[offset:-1]
    return by_length


def _count_ngrams(texts: pa.Array, longest: int) -> pd.Series:
    """Count n-gram occurrences across all texts, processing each distinct word only once."""
    words = split_words(texts)
    padded = [f" {word} " for word in as_strings(words.dictionary)]
    weights = np.repeat(np.bincount(words.codes), [len(word) for word in padded])
    by_length = _extract_ngrams(_normalize_code_points("".join(padded)), longest)
    counts = pd.Series(
        np.concatenate([weights[: len(in_word)][in_word] for _, in_word in by_length])
    )
    return counts.groupby(
        np.concatenate([ngrams[in_word] for ngrams, in_word in by_length]), sort=False
    ).sum()


@dataclass(frozen=True)
class LanguageProfiles:
    """The top `size` n-grams of up to `longest` characters for each language, in descending frequency order."""

    profiles: dict[str, np.ndarray]
    size: int
    longest: int

    def _profile_of(self, chars: np.ndarray) -> np.ndarray:
        ngrams, counts = unique_counts(
            np.concatenate(
                [
                    ngrams[in_word]
                    for ngrams, in_word in _extract_ngrams(chars, self.longest)
                ]
            )
        )
        by_count = np.sort(np.arange(len(ngrams)) - counts * len(ngrams))[: self.size]
        return ngrams[by_count % max(len(ngrams), 1)]

    def _nearest(self, texts: pa.Array) -> list:
        padded = [f" {text} " for text in as_strings(texts)]
        normalized = segments(
            _normalize_code_points("".join(padded)),
            lengths_to_offsets([len(text) for text in padded]),
        )
        text_profiles = [self._profile_of(text) for text in normalized]
        sizes = np.array([len(profile) for profile in text_profiles])
        codes, distinct_ngrams = pd.factorize(np.concatenate(text_profiles))
        text_ranks = np.concatenate([np.arange(size) for size in sizes])
        text_indices = np.repeat(np.arange(len(text_profiles)), sizes)

        predictions = np.full(len(text_profiles), UNDETERMINED, object)
        scores = np.full(len(text_profiles), -1.0)
        has_letter = np.array([any(map(str.isalpha, text)) for text in padded])
        for language, profile in self.profiles.items():
            language_ranks = pd.Index(profile).get_indexer(distinct_ngrams)[codes]
            out_of_place = np.where(
                language_ranks < 0, self.size, np.abs(language_ranks - text_ranks)
            )
            similarity = 1 - np.bincount(
                text_indices, out_of_place, len(text_profiles)
            ) / np.maximum(sizes * self.size, 1)
            is_better = has_letter & (similarity > scores)
            predictions[is_better], scores[is_better] = language, similarity[is_better]
        return [predictions, np.maximum(scores, 0)]

    def identify(self, docs: DataFrame, keep_text: bool = True) -> DataFrame:
        """Predict each row's language from its `text` alone, adding or replacing `lang_pred` and `score`.

        The score is 1 - distance / maximum possible distance. Ties are broken by language name, ascending.
        A text that is null or has no letters gets `und` with score 0, as does every text if no profiles
        were fitted.
        """
        return annotate(
            docs, self._nearest, "lang_pred string, score double", keep_text
        )


def fit_profiles(
    docs: DataFrame, size: int = 1000, longest: int = 4
) -> LanguageProfiles:
    """Fit n-gram profiles on all rows with a non-null `lang`. Frequency ties are broken by the lower n-gram ID."""

    def count_by_language(batch: pa.RecordBatch) -> list:
        languages = batch["lang"].dictionary_encode()
        codes = languages.indices.to_numpy()
        counts = [
            _count_ngrams(batch["text"].filter(codes == code), longest)
            for code in range(codes.max() + 1)
        ]
        labels = languages.dictionary.take(
            np.repeat(
                np.arange(len(counts)), [len(lang_counts) for lang_counts in counts]
            )
        )
        return [
            labels,
            np.concatenate([lang_counts.index for lang_counts in counts]),
            np.concatenate(counts),
        ]

    labelled = docs.where(F.isnotnull("lang")).select("lang", "text")
    counts = summarize_slices(
        labelled, count_by_language, "lang string, gram long, n long"
    ).groupBy("lang", "gram")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = stored(
        counts.agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= size)
    )
    if ranked.where("rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    profiles = defaultdict(list)
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles[row.lang].append(row.gram)
    release_scratch_tables(ranked)
    return LanguageProfiles(
        {language: np.array(ngrams) for language, ngrams in profiles.items()},
        size,
        longest,
    )
