"""Score texts by their likelihood under a probabilistic suffix tree (`suffix_tree`).

All counts are exact and cover every training text. The vocabulary and tree grow with the corpus, so they remain Spark
tables. Texts are stored as slices of symbols, whose n-grams are looked up one level at a time (`key_shards`).
A rare word's probability has two factors: P(rare) from the tree and P(word | rare) from the vocabulary.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.llm.arrays import to_list_column, lengths_to_offsets, segment_sums
from tillhouse.llm.key_shards import (
    count_keys,
    look_up_keys,
    compress_ints,
    shard_count,
    decompress_ints,
    apply_lookup_results,
)
from tillhouse.llm.steps import (
    arrow_schema,
    map_batches,
    unpack_row_with_columns,
    row_without_text,
    stored,
    text_slices,
)
from tillhouse.llm.suffix_tree import (
    END,
    FIRST_WORD,
    RARE,
    SuffixTree,
    build_next_level,
    build_root_level,
    compute_level_weights,
)
from tillhouse.llm.word_shards import (
    WORD_LIST_SCHEMA,
    count_words,
    look_up_words,
    encode_word_list,
)
from tillhouse.llm.words import split_words
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import release_scratch_tables, scratch_scope

# Counting uses larger slices than other stages because each slice shuffles its own distinct n-grams.
COUNT_SLICE_BYTES = 8 << 20

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_TOKENIZED_SCHEMA = f"{WORD_LIST_SCHEMA}, n_tokens array<long>, codes binary"
# Per text: running totals. Per position: the symbol and, for contexts longer than one token, the context ID plus one.
_SLICE_SCHEMA = """
    slice long, n_tokens array<long>, n_known array<long>, logs array<double>, gain array<double>,
    symbols binary, contexts binary
"""


class LanguageModel(NamedTuple):
    """A suffix tree, its `vocabulary` (`word`, count `n` and `symbol`), and the total and distinct token counts."""

    tree: SuffixTree
    vocabulary: DataFrame
    tokens: int
    distinct: int


def _tokenize_slices(docs: DataFrame) -> DataFrame:
    """Tokenize documents and materialize one row per `slice`.

    A slice holds each document's `row` and `n_tokens`, plus a shared word list (`WORD_LIST_SCHEMA`). `codes` holds
    the texts as one stream of indices into that list, with an end-of-text token before and after each text.
    """
    tokenized_schema = arrow_schema(_TOKENIZED_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNT_SLICE_BYTES):
            words = split_words(batch["text"], lower=True)
            dictionary = pa.concat_arrays(
                [words.dictionary, pa.array([_END_TOKEN], words.dictionary.type)]
            )
            codes = np.insert(words.codes, words.offsets, len(words.dictionary))
            word_list, positions = encode_word_list(dictionary, np.bincount(codes[1:]))
            columns = word_list | {
                "n_tokens": np.diff(words.offsets) + 1,
                "codes": compress_ints(positions[codes]),
            }
            rows = to_list_column(batch["row"], np.array([0, len(batch)]))
            yield pa.RecordBatch.from_pylist([columns], tokenized_schema).append_column(
                "row", rows
            )

    schema = StructType.fromDDL(_TOKENIZED_SCHEMA).add(
        "row", ArrayType(docs.schema["row"].dataType)
    )
    return stored(
        map_batches(docs, tokenize, schema).withColumn(
            "slice", F.monotonically_increasing_id()
        )
    )


def _count_tokens(tokenized: DataFrame) -> int:
    return (
        tokenized.select(F.explode("n_tokens").alias("n")).agg(F.sum("n")).first()[0]
        or 0
    )


def _build_vocabulary(
    tokenized: DataFrame, num_shards: int, min_count: int
) -> DataFrame:
    """Aggregate word counts across slices and assign symbols to frequent words, interleaving them across shards."""

    def assign_symbols(words: pa.Table, shard_id: int) -> pa.Table:
        frequent = np.flatnonzero(words["n"].to_numpy() >= min_count)
        symbols = np.full(len(words), RARE)
        ranked = frequent[
            pc.sort_indices(
                words.take(frequent), [("n", "descending"), ("word", "ascending")]
            )
        ]
        symbols[ranked] = FIRST_WORD + np.arange(len(ranked)) * num_shards + shard_id
        symbols[pc.equal(words["word"], _END_TOKEN).to_numpy()] = END
        return words.append_column("symbol", pa.array(symbols))

    return count_words(tokenized, num_shards, assign_symbols, "symbol long")


def _sum_per_text(row: dict, values: np.ndarray) -> np.ndarray:
    """Sum per-token values for each text, skipping the stream's leading end-of-text token, which is not predicted."""
    return segment_sums(values[1:], lengths_to_offsets(row["n_tokens"]))


def _encode_symbols(
    tokenized: DataFrame, vocabulary: DataFrame, num_shards: int, rare_weight: float
) -> DataFrame:
    """Encode slices as symbols and apply the root-level weights. Each distinct word is looked up once per slice."""

    def encode_results(words: pa.Table) -> dict:
        counts = words["n"].fill_null(0).to_numpy()
        symbols = words["symbol"].fill_null(RARE).to_numpy()
        weights = words["weight"].to_numpy()[symbols != RARE]
        return {
            "n": compress_ints(counts),
            "symbol": compress_ints(symbols),
            "weight": weights.tobytes(),
        }

    def encode_slice(row: dict, results: pa.Table) -> dict:
        results, codes = results.sort_by("shard").to_pydict(), decompress_ints(
            row["codes"]
        )
        counts, symbols = (
            np.concatenate([decompress_ints(part) for part in results[name]])
            for name in ("n", "symbol")
        )
        weights = np.full(len(symbols), rare_weight)
        weights[symbols != RARE] = np.frombuffer(b"".join(results["weight"]))
        per_word = {
            "n_known": counts > 0,
            "logs": np.log10(counts + 1),
            "gain": weights,
        }
        sums = {
            name: _sum_per_text(row, values[codes]) for name, values in per_word.items()
        }
        return row | sums | {"symbols": compress_ints(symbols[codes]), "contexts": None}

    results = look_up_words(
        tokenized,
        vocabulary,
        num_shards,
        encode_results,
        "n binary, symbol binary, weight binary",
    )
    return stored(
        apply_lookup_results(
            tokenized.select("slice", "n_tokens", "codes"),
            results,
            encode_slice,
            _SLICE_SCHEMA,
        )
    )


def _candidate_ngram_keys(size: int, row: dict) -> np.ndarray:
    """Return the key of the next-level n-gram ending at each position, or -1 if its prefix or suffix is infrequent."""
    symbols = decompress_ints(row["symbols"])
    contexts = (
        np.append(-1, symbols[:-1])
        if row["contexts"] is None
        else decompress_ints(row["contexts"]) - 1
    )
    if contexts.max() >= np.iinfo(np.int64).max // size:
        raise OverflowError("the n-grams have outgrown their 64-bit keys")
    return np.where(contexts >= 0, contexts * size + symbols, -1)


def _apply_tree_level(
    slices: DataFrame,
    level: DataFrame,
    size: int,
    num_shards: int,
    is_last: bool = False,
) -> DataFrame:
    """Add a level's weights to each slice and use its n-grams as the next contexts. Releases the input `slices`."""

    def update_slice(row: dict, ngram_ids: np.ndarray, weights: np.ndarray) -> dict:
        row = row | {"gain": _sum_per_text(row, weights) + row["gain"]}
        if is_last:
            return row | {"symbols": None, "contexts": None}
        symbols = decompress_ints(row["symbols"])
        contexts = np.append(-1, np.where(symbols == END, -1, ngram_ids)[:-1])
        is_extendable = (contexts >= 0) & (ngram_ids >= 0)
        # Symbols at the other positions are no longer needed, so zero them to improve compression.
        return row | {
            "symbols": compress_ints(symbols * is_extendable),
            "contexts": compress_ints((contexts + 1) * is_extendable),
        }

    updated = stored(
        look_up_keys(
            slices,
            partial(_candidate_ngram_keys, size),
            level,
            num_shards,
            update_slice,
        )
    )
    release_scratch_tables(slices)
    return updated


def fit_language_model(
    docs: DataFrame, depth: int = 3, min_count: int = 8
) -> LanguageModel:
    """Fit a language model on all texts, with contexts of up to `depth` words.

    Null texts are treated as empty, and duplicates are counted. A word or n-gram is frequent if it occurs at least
    `min_count` times, regardless of corpus size.
    """
    with scratch_scope() as keep:
        tokenized = _tokenize_slices(docs.select(F.lit(0).alias("row"), "text"))
        num_tokens = _count_tokens(tokenized)
        num_shards = shard_count(num_tokens)
        vocabulary = keep(stored(_build_vocabulary(tokenized, num_shards, min_count)))
        vocab_size, alphabet_size = vocabulary.agg(
            F.count("*"), F.greatest(F.max("symbol"), F.lit(RARE)) + 1
        ).first()
        frequent = vocabulary.where(F.col("symbol") != RARE)
        slices = _encode_symbols(
            tokenized, frequent.withColumn("weight", F.lit(0.0)), num_shards, 0.0
        )
        release_scratch_tables(tokenized)

        levels = [stored(build_root_level(vocabulary, num_tokens, vocab_size))]
        for context_length in range(1, depth + 1):
            counts = stored(
                count_keys(
                    slices,
                    partial(_candidate_ngram_keys, alphabet_size),
                    num_shards,
                    min_count,
                )
            )
            if counts.isEmpty():
                break
            levels.append(stored(build_next_level(levels[-1], counts, alphabet_size)))
            if context_length < depth:
                slices = _apply_tree_level(
                    slices,
                    counts.withColumn("weight", F.lit(0.0)),
                    alphabet_size,
                    num_shards,
                )
        release_scratch_tables(slices)
        tree = SuffixTree(
            alphabet_size,
            tuple(keep(stored(level)) for level in compute_level_weights(levels)),
        )
    return LanguageModel(tree, vocabulary, num_tokens, vocab_size)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row, dropping `text` and adding or replacing the columns below.

    `n_tokens` counts the words (ASCII-lowercased) plus one end-of-text token, `n_known` counts those seen in training,
    and `train_tokens` is the total number of training tokens. `base_score` is the text's log10 probability under a
    unigram model with add-one smoothing, and `score` is its log10 probability under the tree.

    A null text is treated as empty, so it has only the end-of-text token. Rows are scored independently, regardless
    of ID. A model fitted on no data scores every text 0.
    """
    root, *levels = model.tree.levels
    tokenized = _tokenize_slices(docs.select(row_without_text(), "text"))
    num_shards = shard_count(max(_count_tokens(tokenized), model.tokens))
    rows = stored(tokenized.select("slice", F.posexplode("row").alias("place", "row")))
    is_rare = F.col("symbol") == RARE
    weights = root.select(F.col("key").alias("symbol"), "weight")
    frequent = lookup_join(model.vocabulary.where(~is_rare), weights, "symbol")
    vocabulary = frequent.unionByName(
        model.vocabulary.where(is_rare), allowMissingColumns=True
    )
    slices = _encode_symbols(
        tokenized, vocabulary, num_shards, weights.where(is_rare).first().weight
    )
    release_scratch_tables(tokenized)
    for level in levels:
        slices = _apply_tree_level(
            slices, level, model.tree.size, num_shards, level is levels[-1]
        )

    sums = F.posexplode(F.arrays_zip("n_tokens", "n_known", "logs", "gain")).alias(
        "place", "sums"
    )
    sums = slices.select("slice", sums).select("slice", "place", "sums.*")
    base_score = F.col("logs") - F.col("n_tokens") * math.log10(
        model.tokens + model.distinct + 1
    )
    scores = {
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": base_score,
        "score": base_score + F.col("gain"),
    }
    return unpack_row_with_columns(
        rows.join(sums, ["slice", "place"]).withColumns(scores),
        "n_tokens",
        "n_known",
        *scores,
    ).drop("text")
