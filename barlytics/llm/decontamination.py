"""Detect verbatim benchmark passages in training documents and remove the contaminated documents.

Each task splits its documents into size-bounded shards, builds a suffix array per shard, and searches it for every
benchmark suffix. The corpus is never shuffled, so frequent passages and duplicates cause no skew. The benchmark is
serialized with the tasks in size-bounded partitions: above ``part_bytes``, each partition needs its own corpus scan.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. Positions are zero-based
word offsets, and end positions are exclusive.
"""

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    chunk_slices,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from barlytics.llm.suffix_array import SEPARATOR_ID, SuffixSearch, WordSequence
from barlytics.llm.text import (
    NOT_ALPHANUMERIC,
    Words,
    byte_lengths,
    map_texts,
    unique_column_name,
    utf8,
    expand_struct,
)
from barlytics.operators.ordering import add_global_position
from barlytics.workspace import materialize_as_parquet

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
PART_BYTES = 8 << 20


class BenchmarkPartition:
    """A subset of a benchmark's ``item_id`` and ``text`` rows, tokenized lazily within each task."""

    def __init__(self, items: DataFrame, window: int, shard_bytes: int):
        self.items = items.toArrow()
        self.id_type = items.dtypes[0][1]
        self.window = window
        self.shard_bytes = shard_bytes

    @cached_property
    def _encoded(self) -> tuple[pa.Array, WordSequence]:
        words = Words.of(self.items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        return encoded.dictionary, WordSequence(
            encoded.indices.to_numpy() + 1, words.text_bounds
        )

    def _search(self, texts: pa.Array) -> SuffixSearch:
        (vocabulary, benchmark), words = self._encoded, Words.of(
            texts, NOT_ALPHANUMERIC
        )
        word_ids = (
            pc.index_in(words.strings(), vocabulary)
            .fill_null(SEPARATOR_ID - 1)
            .to_numpy()
            + 1
        )
        return SuffixSearch(
            WordSequence(word_ids, words.text_bounds), benchmark, self.window
        )

    def _stretches(
        self, search: SuffixSearch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start and end of each span in the shard covered by one item's matching windows."""
        benchmark = search.test
        stride = len(search.training.ids)
        positions = np.flatnonzero(benchmark.ids)
        item_idx, _ = benchmark.locate(positions)
        window = np.minimum(
            self.window, benchmark.until_break[benchmark.text_starts[item_idx]]
        )
        is_match = search.longest_matches(positions)[0] >= window
        matches = (
            item_idx[is_match],
            window[is_match],
            *search.occurrences(positions[is_match], window[is_match]),
        )
        item_idx, window, low, high = np.unique(np.stack(matches), axis=1)
        # Offset each item into a disjoint range so that overlapping intervals are only merged within an item.
        starts = (
            np.repeat(item_idx * stride, high - low)
            + search.suffixes[concat_ranges(low, high - low)]
        )
        starts, ends = np.sort(starts), np.sort(starts + np.repeat(window, high - low))
        is_new_span = starts > np.append(-1, ends)[:-1]
        return (
            starts[is_new_span] // stride,
            starts[is_new_span] % stride,
            ends[np.roll(is_new_span, -1)] % stride,
        )

    def _matches_in(self, texts: pa.Array) -> pa.Array:
        search = self._search(texts)
        item_idx, starts, ends = self._stretches(search)
        sort_idx = np.argsort(starts)
        row, offset = search.training.locate(starts[sort_idx])
        item_ids = self.items["item_id"].combine_chunks().take(item_idx[sort_idx])
        matches = to_struct_array(
            start=offset, end=offset + (ends - starts)[sort_idx], item_id=item_ids
        )
        n_words = np.diff(search.training.text_starts) - 1
        return to_struct_array(
            n_words=n_words,
            matches=to_list_array(matches, np.bincount(row, minlength=len(texts))),
        )

    def matches(self, text_column: str) -> Column:
        return_type = f"struct<n_words: long, matches: array<struct<start: long, end: long, item_id: {self.id_type}>>>"
        return map_texts(self._matches_in, text_column, return_type, self.shard_bytes)

    def longest_per_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (
                batch[rows]
                for rows in chunk_slices(byte_lengths(batch["text"]), self.shard_bytes)
            ):
                search = self._search(shard["text"])
                positions = np.flatnonzero(search.test.ids)
                length, match_positions = search.longest_matches(positions)
                item_idx, item_start = search.test.locate(positions)
                row, start = search.training.locate(match_positions)
                item_ids = self.items["item_id"].combine_chunks().take(item_idx)
                columns = [item_ids, item_start, length, shard["id"].take(row), start]
                yield pa.record_batch(
                    columns, ["item_id", "item_start", "length", "id", "start"]
                ).filter(length > 0)


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more partitions, capped at ``part_bytes`` or the largest item size if greater."""
    items = benchmark.select("item_id", utf8("text").alias("text")).filter(
        F.length("text") > 0
    )
    total_bytes, max_item_bytes = items.agg(
        F.sum(F.length("text")), F.max(F.length("text"))
    ).first()
    if (total_bytes or 0) <= part_bytes:
        return [items]
    ranked, n_parts = add_global_position(items, [F.length("text")]).rows, -(
        -total_bytes // part_bytes
    )
    # Round-robin assignment by size keeps partitions within one item of each other, so this converges quickly.
    while True:
        sizes = ranked.groupBy(F.col("pos") % n_parts).agg(
            F.sum(F.length("text")).alias("size")
        )
        if sizes.filter(F.col("size") > max(part_bytes, max_item_bytes)).isEmpty():
            return [
                ranked.filter(F.col("pos") % n_parts == part).drop("pos")
                for part in range(sizes.count())
            ]
        n_parts *= 2


def _count_covered_words(matches_column: str) -> Column:
    """Count the words in the union of the matched spans, which must be sorted by start."""

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        n_new_words = max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(
            (acc["count"] + n_new_words).alias("count"), max_end.alias("reach")
        )

    return F.aggregate(
        matches_column, F.expr("struct(0L AS count, 0L AS reach)"), merge_span
    )["count"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate documents with spans that match ``window`` consecutive words of an item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text``. Adds ``n_words``; ``matches``, the spans covered by each item's
    windows, sorted by ``start``, ``end`` and ``item_id``; and ``n_hit``, the number of words covered by any span.

    A null text has no words, and an item without words matches nothing. Items that share a window all match. Items
    with null or duplicate ids are matched normally. Results depend only on a document's text, and duplicate rows are
    preserved. An empty benchmark produces no matches, and empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be positive")
    first_part, *remaining_parts = _partition_benchmark(benchmark, part_bytes)
    result = expand_struct(
        docs, BenchmarkPartition(first_part, window, shard_bytes).matches(text_column)
    )
    if remaining_parts:
        join_key = unique_column_name(result, "digest")
        extra_column = unique_column_name(result, "more")
        digest = F.sha2(utf8(text_column), 256)

        def match_partition(items: DataFrame) -> DataFrame:
            matches = BenchmarkPartition(items, window, shard_bytes).matches(
                text_column
            )["matches"]
            return materialize_as_parquet(
                docs.select(digest.alias(join_key), F.explode(matches).alias("match")),
                "matches",
            )

        extra_matches = reduce(
            lambda left, right: left.union(right), map(match_partition, remaining_parts)
        )
        result = result.join(
            extra_matches.groupBy(join_key).agg(
                F.collect_set("match").alias(extra_column)
            ),
            digest == F.col(join_key),
            "left",
        )
        result = result.withColumn(
            "matches", F.coalesce(F.concat("matches", extra_column), "matches")
        ).drop(join_key, extra_column)
    result = result.withColumn("matches", F.sort_array(F.array_distinct("matches")))
    return result.withColumn("n_hit", _count_covered_words("matches"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that have no ``find_contamination`` matches, with their columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return (
        find_contamination(wrapped, benchmark, window)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Measure benchmark leakage by finding the longest verbatim match of each benchmark suffix in the corpus.

    Returns one row per ``item_id`` and ``item_start`` whose word occurs in the corpus, with the match ``length`` and
    the document id and ``start`` of one longest occurrence. Items with the same id are aggregated together.
    """
    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))

    def select_longest(matches: DataFrame) -> DataFrame:
        longest = matches.groupBy("item_id", "item_start").agg(
            F.max(F.struct("length", "id", "start")).alias("match")
        )
        return longest.select("item_id", "item_start", "match.*")

    def match_partition(items: DataFrame) -> DataFrame:
        part = BenchmarkPartition(items, WINDOW_WORDS, shard_bytes)
        schema = f"item_id {part.id_type}, item_start long, length long, id {texts.dtypes[0][1]}, start long"
        return materialize_as_parquet(
            select_longest(texts.mapInArrow(part.longest_per_shard, schema)),
            "longest-matches",
        )

    part_matches = map(match_partition, _partition_benchmark(benchmark, part_bytes))
    return select_longest(
        reduce(lambda left, right: left.union(right), part_matches)
    ).withColumnRenamed("id", id_column)
