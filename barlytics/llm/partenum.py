"""Sets of word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and differ in few elements. Sizes are bucketed into bands, and a pair belongs to the
band of its smaller set, which bounds its Hamming distance by some k. For that band, the shingle domain is split into
more than k / 2 partitions of three cells each. Two sets within distance k have at most one difference in some
partition, and so agree on two of its cells. A set's signatures are therefore hashes of its contents in every pair of
cells of every partition.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from barlytics.llm.arrays import (
    lengths_to_offsets,
    chain,
    chunk_slices,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from barlytics.llm.text import WHITE_SPACE, Words, byte_lengths

CELLS = 3
SUBSETS = list(combinations(range(CELLS), CELLS - 1))

# Intermediate arrays are many times larger than their texts, so a task processes small chunks of whole texts or sets.
BYTES_AT_ONCE = 1 << 18
SHINGLES_AT_ONCE = 1 << 15

# The maximum set size of each band.
BAND_LIMITS = np.ceil(1.5 ** np.arange(56)).astype(np.int64)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, as 64-bit fingerprints."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Shingle each text. A text with fewer than ``n_words`` words gives one shingle, or none if it has no words."""
        chunks = list(chunk_slices(byte_lengths(texts), BYTES_AT_ONCE)) or [slice(0, 0)]
        return cls(
            *map(
                np.concatenate,
                zip(*(cls._shingled(texts[chunk], n_words) for chunk in chunks)),
            )
        )

    @staticmethod
    def _shingled(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, WHITE_SPACE)
        n_shingles = np.maximum(words.per_text - n_words + 1, np.sign(words.per_text))
        padded_offsets = lengths_to_offsets(np.maximum(words.per_text, n_words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.per_text)] = (
            words.fingerprints()
        )
        shingles = padded
        for shift in range(1, n_words):
            shingles = chain(shingles[:-1], padded[shift:])
        shingles = shingles[concat_ranges(padded_offsets[:-1], n_shingles)]
        for text_shingles in np.split(shingles, np.cumsum(n_shingles)):
            text_shingles.sort()
        text_ids = parent_indices(n_shingles)
        distinct_mask = run_start_mask(text_ids, shingles)
        return shingles[distinct_mask], np.bincount(
            text_ids[distinct_mask], minlength=len(texts)
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        prefix_sums = [
            np.cumulative_sum(values, include_initial=True)
            for values in (self.shingles, mix64(self.shingles))
        ]
        digest_halves = np.stack(
            [np.diff(sums[lengths_to_offsets(self.sizes)]) for sums in prefix_sums],
            axis=1,
        )
        return pa.array([pair.tobytes() for pair in digest_halves], pa.binary())


@dataclass(frozen=True)
class Signatures:
    """The signatures of a batch of sets. An *entry* is a (set, band) pair in which the set can have a match.

    ``can_lose`` is the maximum number of an entry's signatures that a similar set can lack. It is less than
    ``per_entry``: there are 1.5 times as many partitions as the guarantee needs, so frequent signatures can be skipped.
    """

    values: np.ndarray
    per_entry: np.ndarray
    set_of_entry: np.ndarray
    can_lose: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, threshold: Fraction) -> "Signatures":
        offsets = lengths_to_offsets(sets.sizes)
        chunk_results = []
        for chunk in list(chunk_slices(sets.sizes, SHINGLES_AT_ONCE)) or [slice(0, 0)]:
            chunk_sets = ShingleSets(
                sets.shingles[offsets[chunk.start] : offsets[chunk.stop]],
                sets.sizes[chunk],
            )
            chunk_results.append(cls._signed(chunk_sets, threshold, chunk.start))
        return cls(*map(np.concatenate, zip(*chunk_results)))

    @staticmethod
    def _signed(
        sets: ShingleSets, threshold: Fraction, set_offset: int
    ) -> tuple[np.ndarray, ...]:
        numerator, denominator = threshold.as_integer_ratio()
        min_band = np.searchsorted(
            BAND_LIMITS, -(-sets.sizes * numerator // denominator)
        )
        n_bands = (np.searchsorted(BAND_LIMITS, sets.sizes) - min_band + 1) * np.sign(
            sets.sizes
        )
        set_ids = parent_indices(n_bands)
        band = concat_ranges(min_band, n_bands)
        size = sets.sizes[set_ids]
        limit = BAND_LIMITS[band]

        n_partitions = 3 * (limit * (denominator - numerator) // numerator) // 4 + 1
        max_match_size = np.where(size <= limit, size * denominator // numerator, limit)
        max_distance = (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        # The first difference in a partition changes all but one of its signatures; a second can change that one too.
        max_mismatches = np.minimum(
            (CELLS - 1) * max_distance, (CELLS - 2) * n_partitions + max_distance
        )

        shingles = sets.shingles[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_ids], size)
        ]
        cell_offsets = lengths_to_offsets(CELLS * n_partitions)
        cell = (shingles >> 33).view(np.int64) * np.repeat(
            CELLS * n_partitions, size
        ) >> 31
        cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(cell_hashes, cell + np.repeat(cell_offsets[:-1], size), shingles)
        subset_ids = concat_ranges(band << 40, len(SUBSETS) * n_partitions)
        values = chain(
            mix64(subset_ids),
            cell_hashes.reshape(-1, CELLS)[:, SUBSETS].sum(axis=2).ravel(),
        )
        return values, len(SUBSETS) * n_partitions, set_offset + set_ids, max_mismatches

    def rarest_shared(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply prefix filtering and return the signatures to look up and their set indices, in ascending set order.

        Under any global ordering of signatures, two similar sets share one among their first ``can_lose + 1``.
        Ordering by corpus frequency puts boilerplate last, and signatures that occur once need no lookup at all.
        """
        shared = np.flatnonzero(frequencies > 1)
        entry_ids = parent_indices(self.per_entry)[shared]
        n_singletons = self.per_entry - np.bincount(
            entry_ids, minlength=len(self.per_entry)
        )
        n_lookups = np.maximum(self.can_lose + 1 - n_singletons, 0)
        shared = shared[n_lookups[entry_ids] > 0]
        entry_ids = entry_ids[n_lookups[entry_ids] > 0]
        frequency_order = shared[
            np.lexsort((self.values[shared], frequencies[shared], entry_ids))
        ]
        prefix_indices = concat_ranges(
            np.searchsorted(entry_ids, np.arange(len(n_lookups))), n_lookups
        )
        return (
            self.values[frequency_order[prefix_indices]],
            self.set_of_entry[entry_ids[prefix_indices]],
        )
