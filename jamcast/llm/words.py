"""Vectorized hashing of words and word n-grams for batches of texts within a task."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

_FOLD_ASCII = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# All bytes that occur in the UTF-8 encoding of ASCII and Latin-1 letters.
_WESTERN_BYTES = bytes(range(0xC0)) + b"\xc3"
# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_NON_ASCII_PUNCTUATION = re.compile(
    r"[\x80-\xbf\U00002000-\U0000206f\U00003000-\U0000303f]"
)
# Kana and CJK ideographs, which are written without spaces.
_CJK_CHARACTERS = re.compile(r"[\U00003040-\U000030ff\U00003400-\U00009fff]")
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, one per text, stored in a flat array. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Self:
        """Create a view of an Arrow list array, which must not contain null lists."""
        offsets = list_array.offsets.to_numpy()
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array of signed integers, since Spark has no unsigned types."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(f"i{self.values.itemsize}")
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        """Return only the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_rows:
            values.sort()
        mask = run_starts(sorted_rows.values)
        mask[self.bounds[:-1][self.lengths > 0]] = True
        return sorted_rows.where(mask)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts. Sorts ``values`` in place."""
    values.sort()
    starts = np.flatnonzero(run_starts(values))
    return values[starts], np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def normalize_text(text: bytes) -> bytes:
    """Case-fold the text, replace punctuation with spaces, and pad each Chinese or Japanese character with spaces."""
    if not text.isascii():
        decoded = text.decode(errors="replace")
        if text.translate(None, _WESTERN_BYTES):
            decoded = _CJK_CHARACTERS.sub(
                r" \g<0> ",
                _NON_ASCII_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", decoded)),
            )
        text = decoded.casefold().encode()
    return text.translate(_FOLD_ASCII)


def hash_words(texts: Sequence[bytes]) -> RaggedArray:
    """Return a 64-bit hash of each word, splitting on ASCII whitespace (space, and tab through carriage return)."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Fast path: nearly every word fits in two 64-bit integers, which are read directly from the buffer.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    head = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(head) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    tail = (
        uint64_view[starts[long_indices] + 8]
        & _LOW_BYTES[np.minimum(lengths[long_indices] - 8, 8)]
    )
    hashes[long_indices] = mix64(mix64(hashes[long_indices]) ^ tail)
    for i in long_indices[lengths[long_indices] > 16].tolist():
        hashes[i] = xxh3_64_intdigest(joined[boundaries[2 * i] : boundaries[2 * i + 1]])

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return RaggedArray(hashes, np.searchsorted(starts, text_starts))


def hash_normalized_words(texts: Sequence[bytes]) -> RaggedArray:
    """Return a 64-bit hash of each word, ignoring case and punctuation."""
    return hash_words([normalize_text(text) for text in texts])


def _hash_windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash the sliding window of ``n`` words starting at each position, truncated at the end of the array."""
    hashes = words.copy()
    for offset in range(1, n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-offset] += words[offset:]
    return mix64(hashes)


def ngrams(words: RaggedArray, n: int, *, keep_short: bool = False) -> RaggedArray:
    """Return a 64-bit hash of each word n-gram, in order.

    A text with fewer than ``n`` words yields no n-grams, or a single one of all its words if ``keep_short``
    is set. A text with no words always yields none.
    """
    hashes = _hash_windows(words.values, n)
    is_valid = np.arange(n, len(hashes) + n) <= np.repeat(
        words.bounds[1:], words.lengths
    )
    if keep_short:
        for row in np.flatnonzero((words.lengths > 0) & (words.lengths < n)):
            hashes[words.bounds[row]] = _hash_windows(words[row], n)[0]
            is_valid[words.bounds[row]] = True
    return RaggedArray(hashes, words.bounds).where(is_valid)
