"""Vectorized tokenization, shingling and 64-bit hashing for the texts of an Arrow batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate bytes per word of prose. Only used to size tasks.
BYTES_PER_WORD = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """Compute the Karp-Rabin hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        self._inverse_powers = np.cumprod(np.full(size, _INVERSE_BASE, np.uint64))
        self._sums = np.cumprod(np.full(size, _BASE, np.uint64))
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each pair of bounds."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of the given width, indexed by start position."""
        sums = (self._sums[width:] - self._sums[:-width]) * self._inverse_powers[
            :-width
        ]
        return mix64(sums + np.uint64(width))


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of ``n`` consecutive groups to their ``n + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners_of(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, viewing uint64 hashes as int64 since Spark integers are signed."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each row of a signature matrix into one key per LSH band."""
    n_rows, width = signatures.shape
    salted_hashes = mix64(signatures.astype(np.uint64) + mix64(np.arange(1, width + 1)))
    return salted_hashes.reshape(n_rows, n_bands, width // n_bands).sum(
        axis=2, dtype=np.uint64
    )


class Shingles(NamedTuple):
    """Shingle hashes grouped by text unit; unit ``n`` spans ``offsets[n]:offsets[n + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def distinct(
        self, weights: np.ndarray | None = None
    ) -> tuple[Shingles, np.ndarray]:
        """Deduplicate the shingles within each unit and return them with their occurrence counts.

        If given, ``weights`` must be positive and are summed instead of counting occurrences.
        """
        unit_indices = owners_of(self.offsets)
        pair_keys = self.hashes + mix64(unit_indices)
        sorted_keys = np.sort(pair_keys)
        duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        counts = (
            np.ones(len(pair_keys), np.int64) if weights is None else weights.copy()
        )
        if len(duplicate_keys):
            duplicate_indices = np.flatnonzero(
                KeyCounts(np.unique(duplicate_keys)).holds(pair_keys)
            )
            _, first_indices, inverse = np.unique(
                pair_keys[duplicate_indices], return_index=True, return_inverse=True
            )
            totals = np.bincount(inverse, counts[duplicate_indices])
            counts[duplicate_indices] = 0
            counts[duplicate_indices[first_indices]] = totals
        keep_mask = counts > 0
        return (
            Shingles(self.hashes[keep_mask], offsets_of(keep_mask)[self.offsets]),
            counts[keep_mask],
        )


class KeyCounts:
    """Lookup table of counts by hash. Keys must be sorted ascending; missing keys count as 1."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray | None = None):
        self._keys, self._counts = keys, counts
        prefix_bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that are present in the table."""
        is_present = np.zeros(len(keys), bool)
        is_present[self._find(keys)[0]] = True
        return is_present

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, defaulting to 1."""
        counts = np.ones(len(keys), np.int64)
        query_indices, table_indices = self._find(keys)
        counts[query_indices] = self._counts[table_indices]
        return counts

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Most lookups miss, so prefilter on the hash prefix to skip their binary search.
        query_indices = np.flatnonzero(self._occupied[keys >> self._shift])
        table_indices = np.minimum(
            np.searchsorted(self._keys, keys[query_indices]), len(self._keys) - 1
        )
        is_match = self._keys[table_indices] == keys[query_indices]
        return query_indices[is_match], table_indices[is_match]


class Words:
    """A batch of texts tokenized into words: alphanumeric runs, compared case-insensitively.

    The texts are concatenated, each followed by a newline. ``starts``, ``ends`` and
    ``text_starts`` are code point offsets into the concatenation, and the words of text ``n`` are
    ``offsets[n]:offsets[n + 1]``.
    """

    def __init__(self, texts: list[str]):
        self.code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = offsets_of([len(text) + 1 for text in texts])
        case_folded = _build_case_fold_table(int(self.code_points.max(initial=0))).take(
            self.code_points
        )
        boundaries = np.flatnonzero(np.diff(case_folded > 0, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.letters = RollingHash(case_folded)
        self.hashes = self.letters.spans(self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def next_space(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the end offsets of the given words, including trailing punctuation."""
        spaces = np.flatnonzero(self.code_points <= ord(" "))
        next_starts = np.append(self.starts, len(self.code_points))[word_indices + 1]
        return np.minimum(
            spaces[np.searchsorted(spaces, self.ends[word_indices])], next_starts
        )

    def shingles(self, width: int) -> Shingles:
        """Hash every run of ``width`` words.

        A shorter text yields a single shingle, and a text without words yields none.
        """
        n_words = np.diff(self.offsets)
        widths = np.minimum(n_words, width)
        n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
        starts = concat_ranges(self.offsets[:-1], n_shingles)
        hashes = RollingHash(self.hashes).spans(
            starts, starts + np.repeat(widths, n_shingles)
        )
        return Shingles(hashes, offsets_of(n_shingles))


def _build_case_fold_table(max_code_point: int) -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to zero."""
    table = np.arange(max_code_point + 1, dtype=np.uint32)
    characters = table.view("U1").copy()
    uppercase = np.flatnonzero(np.char.isupper(characters))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    table[~np.char.isalnum(characters)] = 0
    return table
