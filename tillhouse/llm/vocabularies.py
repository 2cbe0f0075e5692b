"""Public tokenizer vocabularies, with a cache so that each distinct word is encoded only once per task.

Vocabulary files are read on the driver and serialized with the tasks, so executors need no local copy.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_column, column_to_bytes
from tillhouse.llm.words import TokenizedTexts, as_strings

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
WORD_CACHE_SIZE = 800_000

# Outside the Latin blocks, regex engines may disagree on which characters are letters.
_NON_LATIN_PATTERN = r"[^\x00-\u024f]"
# Only consecutive whitespace needs the split pattern's lookahead, which slows down every match.
_WHITE_SPACE_RUN = r"\s\s"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(ABC):
    """Base class for encoding words as token ids."""

    def __init__(self, path: str | Path):
        self._file = Path(path).read_bytes()
        self._encode = None
        self._known_words = self._known_ids = pa.array([], pa.binary())

    @abstractmethod
    def _load_encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes a single word."""

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        self._encode = self._encode or self._load_encoder()
        cached_words = self._known_words[:WORD_CACHE_SIZE]
        cached_ids = self._known_ids[:WORD_CACHE_SIZE]
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[
            pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
        ] = np.arange(len(cached_words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))
        encoded = pa.array(
            map(self._encode, as_strings(distinct_words.take(cache_misses))),
            pa.list_(pa.uint32()),
        )
        packed_ids = to_binary_column(
            encoded.values.to_numpy(), encoded.offsets.to_numpy() * 4
        )
        self._known_words = pa.concat_arrays(
            [cached_words, distinct_words.take(cache_misses)]
        )
        self._known_ids = pa.concat_arrays([cached_ids, packed_ids])
        return cache_indices[:-1]

    def encode_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently, and return the flattened token ids and each text's offset into them."""
        cache_indices = self._learn(words.dictionary.cast(pa.binary()))
        data, word_offsets = column_to_bytes(
            self._known_ids.take(cache_indices).take(words.codes)
        )
        return data.view(np.uint32), word_offsets[words.offsets] // 4


class SentencePieces(Vocabulary):
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._file)

    def _load_encoder(self) -> Callable[[str], list[int]]:
        return self._processor().encode

    def byte_fallbacks(self) -> np.ndarray:
        """Return a boolean mask of the byte-fallback tokens, indexed by token id."""
        processor = self._processor()
        return np.array(
            [processor.is_byte(token_id) for token_id in range(processor.vocab_size())]
        )


def _build_byte_decoder() -> dict[int, int]:
    """Map the placeholder code points of a byte-level vocabulary back to bytes.

    Visible Latin-1 bytes represent themselves, and the others are numbered from U+0100.
    """
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {0x100 + index: byte for index, byte in enumerate(invisible_bytes)}


class BytePairs(Vocabulary):
    """A byte-level BPE vocabulary in the `tokenizers` JSON format. Produces the same ids as that library."""

    def __init__(self, path: str | Path):
        super().__init__(path)
        config = json.loads(self._file)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_standard or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
            raise ValueError(
                f"{path} is not a byte-level BPE vocabulary with the standard split"
            )

    def _load_encoder(self) -> Callable[[str], list[int]]:
        """Return an encoder that uses `tiktoken` for plain Latin words and falls back to `tokenizers` otherwise.

        `tiktoken` applies the same merges five times as fast and uses less memory.
        """
        file_bytes = self._file
        config = json.loads(self._file)
        byte_decoder = _build_byte_decoder()
        tokenizer = cache(lambda: Tokenizer.from_buffer(file_bytes))
        vocab = config["model"]["vocab"]
        fast_encode = tiktoken.Encoding(
            "byte pairs",
            pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+""",
            mergeable_ranks={
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in vocab.items()
            },
            special_tokens={},
        ).encode_ordinary
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        needs_fallback = re.compile(
            "|".join([_NON_LATIN_PATTERN, _WHITE_SPACE_RUN, *added_token_patterns])
        ).search
        return lambda word: (
            tokenizer().encode(word, add_special_tokens=False).ids
            if needs_fallback(word)
            else fast_encode(word)
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts, and return the flattened token ids and each text's offset into them.

        Texts are split where whitespace follows a visible character, or where a full stop or a comma follows a
        letter. No token spans these boundaries, so the ids match those of the unsplit texts.
        """
        data, offsets = column_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        is_boundary[1:-1] = (
            (before > ord(" "))
            & (before <= ord("~"))
            & ((after == ord(" ")) | (after == ord("\n")))
        )
        is_boundary[1:-1] |= (
            (before >= ord("a"))
            & (before <= ord("z"))
            & ((after == ord(".")) | (after == ord(",")))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_column(data, boundaries).dictionary_encode()
        return self.encode_words(
            TokenizedTexts(
                segments.dictionary,
                segments.indices.to_numpy(),
                np.searchsorted(boundaries, offsets),
            )
        )
