"""Suffix array over one shard of word ids, with batched passage search."""

from collections.abc import Iterator

import numpy as np

# Approximate cap on the number of words compared per step, summed over all passages.
COMPARISON_BATCH_SIZE = 2**20


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes in each round."""
    size, prefix_length = len(words), 2
    order = np.arange(size, dtype=np.int32)
    rank = np.empty(size, np.int32)
    tied = order.copy()
    key = words.astype(np.int64) << 32 | np.append(words[1:], 0)
    while len(tied):
        key_order = np.argsort(key)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = np.diff(key[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        key = (
            rank[order[tied]].astype(np.int64) << 32 | rank[order[tied] + prefix_length]
        )
        prefix_length *= 2
    return order


class SuffixArray:
    """Suffix array over `words`; `order` holds the start positions of the suffixes in sorted order.

    Words are non-negative integer ids. Each document must end with a unique sentinel id, so that
    matches cannot cross document boundaries. Queries are spans of another array, terminated by -1.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, for each span of `query`, the length of its longest prefix that occurs in the shard.

        The best match is one of the two suffixes next to the span's insertion point, and the search probes both.
        """
        longest = np.zeros(len(starts), np.int64)
        for active, lcp, _ in self._bisect(query, starts, lengths, past_matches=False):
            longest[active] = np.maximum(longest[active], lcp)
        return longest

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, for each span of `query`, the start and end index of its occurrences in `order`."""
        bounds = np.zeros((2, len(starts)), np.int64)
        for bound, past_matches in zip(bounds, (False, True)):
            for active, _, low in self._bisect(query, starts, lengths, past_matches):
                bound[active] = low
        return bounds

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_matches: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run all binary searches in lockstep, yielding the active searches, their match lengths and lower bounds.

        The longest common prefix (LCP) that a span shares with both bounds is not compared again.
        """
        active = np.arange(len(starts))
        low, lcp_low, lcp_high = np.zeros((3, len(active)), np.int64)
        high = np.full(len(active), len(self.order))
        while (is_active := low < high).any():
            active, low, high, lcp_low, lcp_high = (
                values[is_active] for values in (active, low, high, lcp_low, lcp_high)
            )
            middle = (low + high) // 2
            start = starts[active]
            length = lengths[active]
            position = self.order[middle]
            lcp = self._shared_words(
                query, start, length, position, np.minimum(lcp_low, lcp_high)
            )
            go_right = np.where(
                lcp == length,
                past_matches,
                query[start + lcp] > self.words[position + lcp],
            )
            low, lcp_low = np.where(go_right, middle + 1, low), np.where(
                go_right, lcp, lcp_low
            )
            high, lcp_high = np.where(go_right, high, middle), np.where(
                go_right, lcp_high, lcp
            )
            yield active, lcp, low

    def _shared_words(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        min_lcp: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP length of each span and the suffix at its position, given that `min_lcp` words match."""
        lcp = min_lcp.copy()
        active = np.arange(len(starts))
        width = 1
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            suffix_words = self.words.take(
                positions[active, None] + offsets, mode="clip"
            )
            is_equal = (
                query.take(starts[active, None] + offsets, mode="clip") == suffix_words
            )
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
            active = active[all_equal & (lcp[active] < lengths[active])]
            width = min(4 * width, COMPARISON_BATCH_SIZE // max(len(active), 1) + 1)
        return np.minimum(lcp, lengths)
