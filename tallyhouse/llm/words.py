"""Tokenise a chunk of texts into words and shingles, stored as flat NumPy arrays of 64-bit hashes.

Values from all texts share one array, in which ``offsets[i]:offsets[i + 1]`` is the segment for text ``i``.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment of whole numbers, which for hashes wraps around."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


class Sets(NamedTuple):
    """A ragged array of hashes, stored as consecutive segments."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, segment: int) -> np.ndarray:
        """Return the hashes in one segment."""
        return self.hashes[self.offsets[segment] : self.offsets[segment + 1]]

    def distinct(self) -> "Sets":
        """Return a copy with each segment sorted and deduplicated."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), dtype=bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[self.offsets[:-1][self.sizes > 0]] = True
        return Sets(hashes[is_new], counts_to_offsets(is_new)[self.offsets])


class TokenisedTexts(NamedTuple):
    """Word boundaries within ``data``, which holds the lower-cased UTF-8 texts, each followed by a newline."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` characters if given."""
        ends = self.ends
        if prefix_length is not None:
            ends = self.starts
            for _ in range(prefix_length):
                lead_byte = self.data[ends]
                ends = np.minimum(
                    ends
                    + 1
                    + (lead_byte >= 0xC0)
                    + (lead_byte >= 0xE0)
                    + (lead_byte >= 0xF0),
                    self.ends,
                )
        lengths = ends - self.starts
        block_counts = (lengths + 7) >> 3
        byte_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
        blocks = self.packed(
            np.repeat(self.starts, block_counts) + byte_offsets,
            np.repeat(lengths, block_counts) - byte_offsets,
        )
        block_hashes = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
        return mix64(
            segment_sums(block_hashes, counts_to_offsets(block_counts))
            + lengths.view(np.uint64)
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a 64-bit integer."""
        uint64_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def shingles(self, width: int) -> Sets:
        """Hash every shingle of ``width`` words, in order. A shorter text yields one, or none if it has no words."""
        sizes = np.diff(self.offsets)
        padded_starts = self.offsets[:-1] + width * np.arange(len(sizes))
        padded = np.zeros(self.offsets[-1] + width * (len(sizes) + 1), dtype=np.uint64)
        padded[concat_ranges(padded_starts, sizes)] = self.hashes()
        window_hashes = padded[:-width].copy()
        for shift in range(1, width):
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes += padded[shift : shift - width]
        counts = np.maximum(sizes - width + 1, sizes > 0)
        return Sets(
            mix64(window_hashes[concat_ranges(padded_starts, counts)]),
            counts_to_offsets(counts),
        )

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their respective texts."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_offsets[
            np.searchsorted(self.text_offsets, positions, side="right") - 1
        ]
        extra_bytes = np.searchsorted(continuation_bytes, positions) - np.searchsorted(
            continuation_bytes, text_starts
        )
        return (positions - text_starts - extra_bytes).astype(np.int32)


def split_on_whitespace(texts: pa.Array) -> TokenisedTexts:
    """Tokenise on ASCII whitespace, keeping punctuation and lower-casing only A to Z."""
    data, text_offsets = _concat_texts(pc.ascii_lower(texts))
    return _tokenise(
        data, text_offsets, np.frombuffer(data.translate(_NON_WHITESPACE), dtype=bool)
    )


def split_terms(texts: pa.Array) -> TokenisedTexts:
    """Tokenise into lower-cased runs of letters and digits in any script, dropping surrounding punctuation."""
    data, text_offsets = _concat_texts(pc.utf8_lower(texts))
    is_word_byte = np.frombuffer(data.translate(_ALPHANUMERIC), dtype=bool).copy()
    byte_values = np.frombuffer(data, dtype=np.uint8)
    # Exclude Latin-1 symbols (U+0080 to U+00BF), and general and CJK punctuation (from U+2000 and U+3000).
    symbols = np.flatnonzero(byte_values == 0xC2)
    punctuation = np.flatnonzero(
        (byte_values[:-1] | 1 == 0xE3) & (byte_values[1:] == 0x80)
    )
    is_word_byte[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return _tokenise(data, text_offsets, is_word_byte)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b" " * 8]), counts_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def _tokenise(
    data: bytes, text_offsets: np.ndarray, is_word_byte: np.ndarray
) -> TokenisedTexts:
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenisedTexts(
        np.frombuffer(data, dtype=np.uint8),
        text_offsets,
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )
