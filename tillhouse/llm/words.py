"""Whitespace tokenization for batches of texts. A word is a maximal run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, a dictionary index per occurrence, and each text's offset."""

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split texts into words. Null texts yield no words, and `lower` lowercases ASCII letters only."""
    texts = texts.fill_null("")
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a Python `bytes` object. Nulls become empty bytes."""
    return strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(strings: pa.Array) -> list[str]:
    """Convert each string to a Python `str`. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [raw.decode(errors="replace") for raw in as_bytes(strings)]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
