"""A word-level suffix array over one shard of training text, with batched search for test suffixes.

Word ids are positive integers. ``SEPARATOR_ID`` matches nothing, not even itself: it terminates each text and replaces
every training word that is missing from the test vocabulary.
"""

import numpy as np

from barlytics.llm.arrays import GOLDEN_RATIO, mix64, run_start_mask

SEPARATOR_ID = 0


class WordSequence:
    """Concatenated word ids of multiple texts, each terminated by ``SEPARATOR_ID``."""

    def __init__(self, word_ids: np.ndarray, text_bounds: np.ndarray):
        self.ids = np.insert(word_ids, text_bounds[1:], SEPARATOR_ID)
        self.text_starts = text_bounds + np.arange(len(text_bounds))
        separators = np.flatnonzero(self.ids == SEPARATOR_ID)
        self.until_break = np.repeat(
            separators, np.diff(separators, prepend=-1)
        ) - np.arange(len(self.ids))
        self.powers = np.cumprod(np.full(len(self.ids), GOLDEN_RATIO))
        self.prefix_hashes = np.cumulative_sum(
            mix64(self.ids) * self.powers, include_initial=True
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_indices = np.searchsorted(self.text_starts, positions, "right") - 1
        return text_indices, positions - self.text_starts[text_indices]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of each span, still scaled by ``powers[start]``."""
        return self.prefix_hashes[starts + lengths] - self.prefix_hashes[starts]


def sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Return the start positions of suffixes that begin with a word, in lexicographic order up to the first separator.

    Uses prefix doubling (Larsson and Sadakane, 2007): each round sorts only the suffixes that are still tied.
    """
    order = np.flatnonzero(ids)
    n_separators = len(ids) - len(order)
    rank = np.cumsum(ids == SEPARATOR_ID) - 1
    tied = np.arange(len(order))
    keys = ids[order].astype(np.min_scalar_type(ids.max()))
    depth = 1
    while len(tied):
        sort_indices = np.argsort(keys, kind="stable")
        order[tied] = suffixes = order[tied][sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = n_separators + np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(ids) + rank[suffixes + depth]
        depth *= 2
    return order


class SuffixSearch:
    """Binary search for suffixes of ``test`` in the suffix array of ``training``.

    The first ``exact_words`` words of a match are compared directly. The full match length is then found by binary
    search on hashes, which avoids quadratic time on long duplicated texts.
    """

    def __init__(self, training: WordSequence, test: WordSequence, exact_words: int):
        self.training = training
        self.test = test
        self.exact_words = exact_words
        self.suffixes = sort_suffixes(training.ids)

    def _common_length(
        self, train_starts: np.ndarray, test_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        limits = np.minimum(limits, self.training.until_break[train_starts])
        length = np.zeros(len(train_starts), np.int64)
        active = np.arange(len(train_starts))
        for offset in range(self.exact_words):
            active = active[
                self.training.ids[train_starts[active] + offset]
                == self.test.ids[test_starts[active] + offset]
            ]
            length[active] += 1
            active = active[limits[active] > offset + 1]
        while len(active):
            train_pos = train_starts[active]
            test_pos = test_starts[active]
            mid = (length[active] + limits[active] + 1) // 2
            scaled_train_hashes = (
                self.training.hashes(train_pos, mid) * self.test.powers[test_pos]
            )
            is_match = (
                scaled_train_hashes
                == self.test.hashes(test_pos, mid) * self.training.powers[train_pos]
            )
            length[active[is_match]], limits[active[~is_match]] = (
                mid[is_match],
                mid[~is_match] - 1,
            )
            active = active[length[active] < limits[active]]
        return length

    def _insertion_points(
        self, starts: np.ndarray, lengths: np.ndarray, after_matches: bool = False
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            train_starts = self.suffixes[mid]
            test_starts = starts[active]
            lcp = self._common_length(train_starts, test_starts, lengths[active])
            is_less = (
                self.training.ids[train_starts + lcp] < self.test.ids[test_starts + lcp]
            )
            search_right = np.where(lcp == lengths[active], after_matches, is_less)
            low[active[search_right]], high[active[~search_right]] = (
                mid[search_right] + 1,
                mid[~search_right],
            )
        return low

    def longest_matches(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length in words and one training position of each test suffix's longest prefix match."""
        if not len(self.suffixes):
            return np.zeros_like(starts), np.zeros_like(starts)
        lengths = self.test.until_break[starts]
        insert_at = self._insertion_points(starts, lengths)
        left = self.suffixes.take(insert_at - 1, mode="clip")
        right = self.suffixes.take(insert_at, mode="clip")
        left_lcp, right_lcp = (
            self._common_length(train_starts, starts, lengths)
            for train_starts in (left, right)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left, right
        )

    def occurrences(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``suffixes`` that start with each test span."""
        return self._insertion_points(starts, lengths), self._insertion_points(
            starts, lengths, after_matches=True
        )
