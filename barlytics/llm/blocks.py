"""Compute corpus-wide key counts and join them back to the documents that need them.

There are about as many distinct n-grams as words, so their counts are too large to broadcast and expensive to join to
one row per word. Instead, documents are packed into blocks of bounded size. Each block pre-aggregates its counts and
sends each distinct key once to the shard that owns it. The shard sums the counts and responds to each block with the
totals, in request order.

Hot keys occur in every block, so their shards would receive requests from the whole corpus. To limit this skew, fan-in
is capped at about ``MAX_FAN_IN`` senders per task. Above that, a tree aggregation assigns blocks to intermediate
aggregators called *relays*. Each relay combines its blocks' requests for a wide key range, forwards them to shards
with narrower ranges, and returns the totals to the blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    chunk_slices,
    flatten_binary_array,
    run_start_mask,
)
from barlytics.llm.text import limit_arrow_batch_size, byte_lengths

BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 16

# A block's fan-out equals a shard's fan-in. Above this limit, each message would contain only a few keys.
MAX_FAN_IN = 1 << 14

REQUEST_SCHEMA = "block long, shard long, n_keys long, gaps binary, counts binary"
RESPONSE_SCHEMA = (
    "block long, shard long, totals binary, n_distinct long, n_counted long"
)

KeyCountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of unsigned integers as one byte string of varints, with seven data bits per byte."""
    max_width = max(1, (int(values.max(initial=0)).bit_length() + 6) // 7)
    data = np.empty((len(values), max_width), np.uint8)
    widths = np.ones(len(values), np.uint8)
    for byte_index in range(max_width):
        remaining = values >> (7 * byte_index)
        continuation_bit = (remaining > 127).view(np.uint8)
        data[:, byte_index] = remaining.astype(np.uint8) & 127 | continuation_bit << 7
        widths += continuation_bit
    return to_binary_array(
        data[np.arange(max_width, dtype=np.uint8) < widths[:, None]],
        lengths_to_offsets(widths)[offsets],
    )


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode varint byte strings into one flat integer array."""
    data, _ = flatten_binary_array(encoded)
    end_indices = np.flatnonzero(data < 128)
    widths = np.diff(end_indices, prepend=-1)
    values = data[end_indices].astype(np.uint64)
    for byte_index in range(1, widths.max(initial=0)):
        values = np.where(
            widths > byte_index,
            values << 7 | data[end_indices - byte_index] & 127,
            values,
        )
    return values


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of at most ``block_bytes``. A per-row overhead ensures that empty texts count too."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        blocks = [
            rows[chunk]
            for chunk in chunk_slices(
                byte_lengths(rows["text"]) + ROW_OVERHEAD_BYTES, block_bytes
            )
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in _split_into_blocks(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        n_bytes = int(byte_lengths(block["text"]).sum())
        yield pa.record_batch(
            {"n_bytes": [n_bytes], "rows": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_block(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _build_shard_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, keys_per_shard: int
) -> pa.RecordBatch:
    """Build one request for each shard that owns any of the sorted keys. Keys are delta-encoded."""
    shard_ids, relative_keys = np.divmod(keys, np.uint64(keys_per_shard))
    starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(starts, len(keys))
    deltas = relative_keys - np.roll(relative_keys, 1)
    deltas[starts] = relative_keys[starts]
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "shard": shard_ids[starts].astype(np.int64),
            "n_keys": np.diff(offsets),
            "gaps": encode_varints(deltas, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one shard's distinct keys (relative to its start), their summed counts, and each entry's key index."""
    n_keys = requests["n_keys"].to_numpy()
    keys = np.cumulative_sum(
        decode_varints(requests["gaps"].combine_chunks()), include_initial=True
    )
    keys, inverse = np.unique(
        keys[1:] - np.repeat(keys[lengths_to_offsets(n_keys)[:-1]], n_keys),
        return_inverse=True,
    )
    return (
        keys,
        np.bincount(
            inverse, decode_varints(requests["counts"].combine_chunks())
        ).astype(np.int64),
        inverse,
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_distinct: int, n_counted: int
) -> pa.Table:
    """Build one response per request from per-entry totals. Only the first carries ``n_distinct`` and ``n_counted``."""
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "totals": encode_varints(
                totals, lengths_to_offsets(requests["n_keys"].to_numpy())
            ),
            "n_distinct": is_first * n_distinct,
            "n_counted": is_first * n_counted,
        }
    )


def _aggregate_shard_requests(requests: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_counts_by_key(requests)
    return _build_responses(
        requests, totals[inverse], np.count_nonzero(totals), totals.sum()
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    totals = decode_varints(answers.sort_by("shard")["totals"].combine_chunks())
    n_distinct, n_counted = (
        answers[name].to_numpy().sum() for name in ("n_distinct", "n_counted")
    )
    return _build_responses(
        requests, totals[_sum_counts_by_key(requests)[2]], n_distinct, n_counted
    )


def _tree_aggregate_requests(
    requests: DataFrame, keys_per_shard: int, fan_in: int, n_relays: int
) -> DataFrame:
    """Return the responses to ``requests``. Each tree level divides the relay count and shard width by ``fan_in``."""
    if n_relays == 1:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_shard_requests, RESPONSE_SCHEMA
        )
    subshard_size = keys_per_shard // fan_in

    def combine_requests(group: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_counts_by_key(group)
        first_key = np.uint64(group["shard"][0].as_py() * keys_per_shard)
        return pa.table(
            _build_shard_requests(
                group["relay"][0].as_py(), first_key + keys, sums, subshard_size
            )
        )

    relays = requests.withColumn(
        "relay", F.pmod(F.xxhash64("block"), F.lit(n_relays))
    ).groupBy("relay", "shard")
    responses = _tree_aggregate_requests(
        relays.applyInArrow(combine_requests, REQUEST_SCHEMA),
        subshard_size,
        fan_in,
        n_relays // fan_in,
    )
    responses_by_relay = responses.withColumn(
        "wider", F.expr(f"shard div {fan_in}")
    ).groupBy("block", "wider")
    return relays.cogroup(responses_by_relay).applyInArrow(
        _relay_responses, RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a binary ``text`` column, materialized as compressed blocks so every pass reads the same blocks."""

    table: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def pack(
        cls, rows: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
    ) -> "TextBlocks":
        limit_arrow_batch_size(rows.sparkSession)
        blocks = rows.mapInArrow(
            lambda batches: _serialize_blocks(batches, block_bytes),
            "n_bytes long, rows binary",
        )
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        blocks.write.parquet(folder, compression="none")
        table = rows.sparkSession.read.schema(blocks.schema).parquet(folder)
        n_blocks, n_bytes = table.agg(F.count("*"), F.sum("n_bytes")).first()
        return cls(table.select("block", "rows"), n_blocks, n_bytes or 0)

    def count(self, count_fn: KeyCountFn, key_bits: int = 64) -> DataFrame:
        """Sum key counts across all blocks. ``count_fn`` returns a block's distinct keys, ascending, and their counts.

        Pass the result to ``map_with_totals``. Summing its ``n_counted`` column gives the total count, and summing
        ``n_distinct`` gives the number of keys with a positive total.
        """
        n_senders = max(2, self.n_blocks)
        n_levels = math.ceil(math.log(n_senders, MAX_FAN_IN))
        fan_in = math.ceil(n_senders ** (1 / n_levels))
        n_relays = fan_in ** (n_levels - 1)
        keys_per_shard = ((1 << key_bits) // (fan_in * n_relays) + 1) * n_relays

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield _build_shard_requests(
                        block_id, *count_fn(_deserialize_block(rows)), keys_per_shard
                    )

        return _tree_aggregate_requests(
            self.table.mapInArrow(build_requests, REQUEST_SCHEMA),
            keys_per_shard,
            fan_in,
            n_relays,
        )

    def map_with_totals(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's rows and, for each result of ``count``, the totals of the block's keys."""
        n_sources = len(count_dfs)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            source_ids = responses["tally"].to_numpy()
            totals = responses["totals"].combine_chunks()
            totals_by_source = [
                decode_varints(totals.filter(source_ids == i)).view(np.int64)
                for i in range(n_sources)
            ]
            return func(_deserialize_block(block["rows"][0]), totals_by_source)

        tagged_dfs = (
            df.select("block", "shard", "totals", F.lit(i).alias("tally"))
            for i, df in enumerate(count_dfs)
        )
        responses = reduce(lambda left, right: left.union(right), tagged_dfs)
        return (
            self.table.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )
