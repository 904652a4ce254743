"""Non-recursive suffix array construction by Lyndon prefix grouping (based on Baier, 2016).

Baier's two phases process groups sequentially. This implementation refines all groups in each pass,
which allows vectorization at the cost of one sort per pass.
"""

from __future__ import annotations

import numpy as np

from lakeops.llm.hashing import offsets_of, concat_ranges


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    groups = _SuffixGroups(data)
    _group_by_lyndon_prefix(groups)
    _order_within_groups(groups)
    order = np.empty(len(data) + 1, np.int64)
    order[groups.group_of] = np.arange(len(order))
    return order[1:]


def _group_by_lyndon_prefix(groups: _SuffixGroups) -> None:
    """Group tied suffixes by their longest Lyndon prefix, or by repetitions of it.

    A prefix is extended until the suffix that follows it is in a lower group. Prefixes still growing
    after log n passes make little progress per pass, so the second phase completes them by doubling.
    """
    tied = groups.tied()
    for _ in range(len(groups.group_of).bit_length()):
        extendable = tied[groups.following(tied) >= groups.group_of[tied]]
        if not len(extendable):
            break
        tied = groups.extend(extendable)


def _order_within_groups(groups: _SuffixGroups) -> None:
    """Sort suffixes that share a Lyndon prefix by the suffix that follows the prefix.

    Each pass doubles the number of Lyndon words used to compare tied suffixes.
    """
    tied = groups.tied()
    while len(tied):
        tied = groups.extend(tied)


class _SuffixGroups:
    """Suffixes partitioned into ordered groups by common prefix, initially a single symbol.

    Each group is a contiguous range of the suffix array, identified by its start index.
    """

    def __init__(self, data: bytes):
        # Append a sentinel smaller than any byte. It can never be part of a common prefix.
        symbols = np.append(np.frombuffer(data, np.uint8).astype(np.int64) + 1, 0)
        bounds = offsets_of(np.bincount(symbols))
        self.group_of = bounds[symbols]
        self._end_of = np.empty(len(symbols), np.int64)
        self._end_of[self.group_of] = bounds[1:][symbols]
        self._follower_of = np.arange(1, len(symbols) + 1)

    def tied(self) -> np.ndarray:
        """Return the suffixes in groups with more than one member."""
        return np.flatnonzero(self._end_of[self.group_of] - self.group_of > 1)

    def following(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the group of the suffix that starts right after each suffix's current prefix."""
        return self.group_of[self._follower_of[suffixes]]

    def extend(self, suffixes: np.ndarray) -> np.ndarray:
        """Extend each prefix by the prefix that follows it and return the suffixes still tied.

        The suffixes move into new groups at the upper end of their current group's range.
        """
        sort_keys = self.group_of[suffixes] * len(self.group_of) + self.following(
            suffixes
        )
        self._follower_of[suffixes] = self._follower_of[self._follower_of[suffixes]]
        sort_keys, suffixes = _sort_by(sort_keys, suffixes)

        old_groups = self.group_of[suffixes]
        run_starts, sizes = _find_equal_runs(old_groups)
        self._end_of[old_groups[run_starts]] -= sizes
        slots = concat_ranges(self._end_of[old_groups[run_starts]], sizes)

        run_starts, sizes = _find_equal_runs(sort_keys)
        new_groups = slots[run_starts]
        self._end_of[new_groups] = new_groups + sizes
        self.group_of[suffixes] = np.repeat(new_groups, sizes)
        return np.delete(suffixes, run_starts[sizes == 1])


def _sort_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one int64 are bit-packed for a much faster sort."""
    value_bits = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = (keys << value_bits) | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    bounds = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    return bounds[:-1], bounds[1:] - bounds[:-1]
