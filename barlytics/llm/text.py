"""Helpers for passing text to Arrow UDFs as size-limited chunks of UTF-8 bytes, and for vectorised tokenisation."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    chunk_slices,
    flatten_binary_array,
    mix64,
    parent_indices,
    concat_ranges,
)

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Alternative sets of word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, evaluating it only once."""
    name = unique_column_name(df, "fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def decoded(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    The default batch is 10,000 documents, and a task holds several copies of it off-heap. The setting is read at query
    execution time, so it must remain set on the session. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to one result. ``kernel`` receives whole texts as bytes, in chunks of about ``chunk_bytes``."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(byte_lengths(texts), chunk_bytes):
                yield kernel(texts[chunk])

    limit_arrow_batch_size(SparkSession.active())
    return apply_in_chunks(utf8(column))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words, with ASCII letters lowercased."""

    letters: bytes
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        data, offsets = flatten_binary_array(texts)
        raw = data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        first = np.flatnonzero(in_word & ~continues_word[:-1])
        last = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            raw.lower().translate(None, separators),
            lengths_to_offsets(last - first + 1),
            np.searchsorted(first, offsets),
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.text_bounds)

    def strings(self) -> pa.Array:
        return to_binary_array(self.letters, self.word_bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = np.ndarray(
            len(self.letters) + 1, "<u8", self.letters + bytes(8), strides=(1,)
        )
        n_blocks = (np.diff(self.word_bounds) + 7) >> 3
        word_indices = parent_indices(n_blocks)
        block_starts = self.word_bounds[word_indices] + 8 * concat_ranges(0, n_blocks)
        remaining_bytes = (self.word_bounds[word_indices + 1] - block_starts).astype(
            np.uint64
        )
        trimmed_blocks = blocks[block_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(mix64(trimmed_blocks) + remaining_bytes),
            lengths_to_offsets(n_blocks)[:-1],
        )
