"""Vectorised tokenisation of text batches, with no per-word Python code."""

from collections.abc import Callable, Mapping
from functools import cached_property
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from trendloom.llm.arrays import (
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    strings,
    to_utf8_buffers,
)

# Maps UTF-8 bytes to a mask of those that belong to a word. Newlines must never be included.
WordRule = Callable[[np.ndarray], np.ndarray]

NON_ASCII = bytes(range(128, 256)).decode("latin-1")

# Unicode punctuation, symbol and emoji blocks: the range of their two-byte UTF-8 prefix, and their width in bytes.
_SYMBOL_BLOCKS = (
    (0xC280, 0xC2BF, 2),
    (0xE280, 0xE2AF, 3),
    (0xE380, 0xE380, 3),
    (0xF09F, 0xF09F, 4),
)


def byte_classes(content: np.ndarray, classes: Mapping[str, int]) -> np.ndarray:
    """Classify each byte using a mapping from character sets to class IDs. Unlisted bytes get class 0."""
    table = bytearray(256)
    for characters, class_id in classes.items():
        for byte in characters.encode("latin-1"):
            table[byte] = class_id
    return np.frombuffer(bytearray(content).translate(table), np.uint8)


def is_one_of(content: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that are in `characters`."""
    return byte_classes(content, {characters: 1}).view(bool)


def non_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return ~is_one_of(content, whitespace)


def non_punctuation(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return is_one_of(content, ascii_letters + digits + NON_ASCII)


def alphanumeric(content: np.ndarray, joiners: str = "") -> np.ndarray:
    """Return a byte mask of letters and digits in any script, including single `joiners` between them."""
    mask = non_punctuation(content)
    lead_idx = np.flatnonzero(content >= 0xC2)
    prefixes = content[lead_idx].astype(np.int32) << 8 | content[lead_idx + 1]
    for first, last, width in _SYMBOL_BLOCKS:
        mask[
            lead_idx[(prefixes >= first) & (prefixes <= last), None] + np.arange(width)
        ] = False
    if joiners:
        mask[1:-1] |= is_one_of(content, joiners)[1:-1] & mask[:-2] & mask[2:]
    return mask


class Words:
    """A tokenised batch of texts, in order. The words of text i run from `offsets[i]` up to `offsets[i + 1]`.

    `content` holds the bytes of all texts, each followed by a newline. `starts` and `ends` are offsets into it.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self.content, self.text_starts = to_utf8_buffers(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self.inside = rule(self.content)
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def strings(self) -> pa.StringArray:
        """All words as an Arrow string array."""
        return strings(
            lengths_to_offsets(self.ends - self.starts), self.content[self.inside]
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.StringArray:
        """The distinct words. Features that depend only on spelling are computed once per entry."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        sums = np.zeros(len(self), np.uint64)
        for shift, multiplier in enumerate(odd_multipliers(min(n, len(self)), seed=1)):
            end = len(self) - shift
            np.add(
                sums[:end],
                self.hashes[shift:] * multiplier,
                out=sums[:end],
                where=self.remaining[:end] > shift,
            )
        return mix64(sums)

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `content` to code point offsets within their own text."""
        starts = self.text_starts[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]
        extra_bytes = np.searchsorted(self._continuations, positions) - np.searchsorted(
            self._continuations, starts
        )
        return positions - starts - extra_bytes

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.content & 0xC0 == 0x80)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))
