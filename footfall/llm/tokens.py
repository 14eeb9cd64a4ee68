"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import codecs
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.arrays import flatten_to_bytes

# Limits for the per-task token id cache: entry count (no eviction) and word length in characters.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def load_default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts without adding special tokens.

    For a byte-level tokenizer, texts are split into words at guaranteed token boundaries, and each
    distinct word is encoded once. The file is read on construction, so executors do not need it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the per-text offsets."""
        data, offsets = flatten_to_bytes(texts)
        boundaries = (
            _find_word_starts(data, offsets)
            if self._is_byte_level
            else np.unique(offsets)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(word) or self._encode_word(word) for word in distinct_words
        ]
        ids, word_offsets = flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return ids.view(np.uint32), word_offsets[boundaries.searchsorted(offsets)] // 4

    def _encode_word(self, word: str) -> bytes:
        if self._is_byte_level and _LATIN_WORD_PATTERN.fullmatch(word):
            # Fast path: letter-only words skip pre-tokenization, which is slower than the merges.
            symbols, _ = codecs.charmap_decode(word.encode(), "strict", _BYTE_SYMBOLS)
            ids = [token.id for token in self._tokenizer.model.tokenize(symbols)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._known) < _MAX_CACHED_WORDS
        ):
            self._known[word] = encoded
        return encoded

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_byte_level(self) -> bool:
        """Whether the standard byte-level regex is the only preprocessing before merging."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                re.fullmatch(r"<[^\s,.!]*", token.content) for token in added_tokens
            )
        )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where the byte-level regex is guaranteed to split.

    The regex splits before the last whitespace preceding a visible character, and also after it
    unless it is a space. It also splits between a letter and a punctuation mark.
    """
    current, following = data[:-1], data[1:]
    # In UTF-8, non-ASCII whitespace always starts with byte 0xC2 or 0xE1 to 0xE3.
    precedes_visible = (following > 0x20) & (following < 0xE1) & (following != 0xC2)
    # The regex cannot look ahead past the end of a text or the start of a special token.
    precedes_visible &= following != ord("<")
    precedes_visible[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_line_break = (current == ord("\n")) & precedes_visible
    is_letter = (current | 0x20) - np.uint8(ord("a")) < 26
    precedes_punctuation = (
        (following == ord(",")) | (following == ord(".")) | (following == ord("!"))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = is_line_break | (current == ord(" ")) & precedes_visible
    is_start[1:-1] |= is_line_break | is_letter & precedes_punctuation
    is_start[offsets] = True
    return np.flatnonzero(is_start)
