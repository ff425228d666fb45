"""Exact Jaccard self-join on word shingles, returning similar pairs or groups of near duplicates.

1. Count signatures across the corpus and keep each document's rarest ones as its required lookup keys.
   Most documents keep none. Documents with identical shingle sets are linked directly and deduplicated.
2. A signature's *leader* is its lowest-rarity document, and a document's *anchor* is its lowest-rarity leader.
   Compare each document with its anchor in size-bounded slices. Documents linked to their anchor are *settled*.
3. For signatures that still span unconnected documents, group those documents by their lowest-rarity anchor and
   compare the slices pairwise. Documents settled with that anchor need no comparison with each other, so a large
   cluster of near duplicates costs one comparison per member rather than one per pair.
4. Compute connected components over the resulting links.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from barlytics.llm.blocks import BLOCK_BYTES, TextBlocks
from barlytics.llm.components import connected_components
from barlytics.llm.partenum import ShingleSets, Signatures
from barlytics.llm.skew import aggregate_by_key
from barlytics.llm.text import byte_lengths, unique_column_name, utf8
from barlytics.parallelism import broadcast_if_small
from barlytics.sources.folders import temporary_folder
from barlytics.workspace import materialize_as_parquet, get_shared_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLICE_BYTES = 1 << 20

# Signatures are counted by a prefix this many bits longer than the bit length of the corpus size. A collision only
# overestimates a signature's frequency, which may add a lookup but never loses a link.
SPARE_BITS = 4

PROFILE_SCHEMA = "id long, n_bytes long, n_shingles long, digest binary, rarity double, signatures array<long>"
COMPONENTS_SCHEMA = "id long, component long, label long"
PAIRS_SCHEMA = "id long, other_id long, similarity double"


def _build_document_profiles(
    blocks: TextBlocks, n_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's shingle set digest, lookup signatures and mean signature rarity."""
    key_bits = min(64, blocks.n_bytes.bit_length() + SPARE_BITS)

    def count_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        signatures = Signatures.of(ShingleSets.of(batch["text"], n_words), threshold)
        return np.unique(signatures.values >> (64 - key_bits), return_counts=True)

    def profile_batch(batch: pa.RecordBatch, totals: list[np.ndarray]) -> pa.Table:
        sets = ShingleSets.of(batch["text"], n_words)
        signatures = Signatures.of(sets, threshold)
        frequencies = totals[0][
            np.unique(signatures.values >> (64 - key_bits), return_inverse=True)[1]
        ]
        lookups, lookup_rows = signatures.rarest_shared(frequencies)
        row = np.repeat(signatures.set_of_entry, signatures.per_entry)
        return pa.table(
            {
                "id": batch["id"],
                "n_bytes": byte_lengths(batch["text"]).astype(np.int64),
                "n_shingles": sets.sizes,
                "digest": sets.digests(),
                "rarity": np.bincount(row, 1 / frequencies, len(batch))
                / np.bincount(row, None, len(batch)).clip(1),
                "signatures": to_list_array(
                    lookups.view(np.int64),
                    np.bincount(lookup_rows, minlength=len(batch)),
                ),
            }
        )

    return blocks.map_with_totals(
        [blocks.count(count_signatures, key_bits)], profile_batch, PROFILE_SCHEMA
    )


class _SignatureIndex:
    """An inverted index from signatures to the documents in one task."""

    def __init__(self, rows: pa.Table, n_words: int, threshold: Fraction):
        sets = ShingleSets.of(rows["text"].combine_chunks(), n_words)
        signatures = rows["signatures"].combine_chunks()
        self.rows = rows
        self.threshold = threshold
        self.sizes = sets.sizes
        self.set_bounds = lengths_to_offsets(sets.sizes)
        self.shingles = pa.array(sets.shingles).dictionary_encode().indices.to_numpy()
        self.in_set = np.zeros(len(self.shingles), bool)
        signature_counts = signatures.value_lengths().to_numpy()
        bucket_ids = signatures.flatten().dictionary_encode().indices.to_numpy()
        self.buckets_of_rows = np.split(bucket_ids, np.cumsum(signature_counts)[:-1])
        self.members = parent_indices(signature_counts)[np.argsort(bucket_ids)]
        self.bucket_sizes = np.bincount(bucket_ids)
        self.bucket_bounds = lengths_to_offsets(self.bucket_sizes)

    def _members_of(self, buckets: np.ndarray) -> np.ndarray:
        return self.members[
            concat_ranges(self.bucket_bounds[buckets], self.bucket_sizes[buckets])
        ]

    def _similar(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``candidates`` whose similarity to ``row`` meets the threshold, and the similarities."""
        other_rows = np.flatnonzero(np.bincount(candidates))
        row_shingles = self.shingles[self.set_bounds[row] : self.set_bounds[row + 1]]
        sizes = self.sizes[other_rows]
        self.in_set[row_shingles] = True
        is_shared = self.in_set[
            self.shingles[concat_ranges(self.set_bounds[other_rows], sizes)]
        ]
        self.in_set[row_shingles] = False
        intersection = np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1])
        union = sizes + len(row_shingles) - intersection
        meets_threshold = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return other_rows[meets_threshold], (intersection / union)[meets_threshold]

    def components(self) -> pa.Table:
        """Return each row's ``id``, its minimum connected ``label`` as ``component``, and its updated ``label``.

        Rows with the same label are already known to be connected and are not compared. A row connected to its
        ``anchor`` gets the anchor id as its updated label.
        """
        component = self.rows["label"].to_numpy().copy()
        is_unresolved = self.bucket_sizes > 1
        for row, buckets in enumerate(self.buckets_of_rows):
            if len(buckets := buckets[is_unresolved[buckets]]):
                members = self._members_of(buckets)
                is_unconnected = component[members] != component[row]
                is_unresolved[buckets] = np.logical_or.reduceat(
                    is_unconnected, lengths_to_offsets(self.bucket_sizes[buckets])[:-1]
                )
                if is_unconnected.any() and len(
                    matches := self._similar(row, members[is_unconnected])[0]
                ):
                    labels = component[np.append(matches, row)]
                    component[np.isin(component, labels)] = labels.min()
        ids = self.rows["id"].combine_chunks()
        anchors = self.rows["anchor"]
        in_anchor_component = (
            component == component[pc.index_in(anchors, ids).to_numpy()]
        )
        return pa.table(
            {
                "id": ids,
                "component": component,
                "label": np.where(in_anchor_component, anchors.to_numpy(), component),
            }
        )

    def pairs(self) -> pa.Table:
        """Return ``id``, ``other_id`` and ``similarity`` for each matching pair, with ``id < other_id``."""
        ids, pair_batches = self.rows["id"].to_numpy(), []
        for row, members in enumerate(map(self._members_of, self.buckets_of_rows)):
            matches, similarities = self._similar(row, members[ids[members] > ids[row]])
            pair_batches.append(
                (np.full(len(matches), ids[row]), ids[matches], similarities)
            )
        return pa.table(
            list(map(np.concatenate, zip(*pair_batches))),
            ["id", "other_id", "similarity"],
        )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Runs exact comparisons on ``candidates``, a materialized table of ``id``, ``signatures`` and ``text``."""

    candidates: DataFrame
    n_words: int
    threshold: Fraction
    slice_bytes: int

    def sliced(self, df: DataFrame, *group_columns: str) -> tuple[DataFrame, DataFrame]:
        """Hash each row to a ``slice`` within its group, and return the rows and each group's ``n_slices``."""
        slice_counts = aggregate_by_key(
            df,
            group_columns,
            F.ceil(F.sum("n_bytes") / self.slice_bytes).alias("n_slices"),
        )
        return (
            df.join(slice_counts, list(group_columns)).withColumn(
                "slice", F.pmod(F.xxhash64("id"), "n_slices")
            ),
            slice_counts,
        )

    def compare(
        self,
        tiles: DataFrame,
        result: Callable[[_SignatureIndex], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Co-locate and compare documents by ``tile``. Small tiles share a task, which can only add true links."""
        n_words, threshold = self.n_words, self.threshold
        tiles = materialize_as_parquet(
            tiles.select("id", "n_bytes", "label", "anchor", "tile"), "tiles"
        )
        n_rows, n_bytes = tiles.agg(F.count("*"), F.sum("n_bytes")).first()
        n_tasks = (n_bytes or 0) // self.slice_bytes + 1
        assignments = tiles.select(
            "id", "label", "anchor", F.pmod("tile", F.lit(n_tasks)).alias("task")
        )
        tasks = self.candidates.join(
            broadcast_if_small(assignments, n_rows), "id"
        ).groupBy("task")
        links = tasks.applyInArrow(
            lambda rows: result(_SignatureIndex(rows, n_words, threshold)), schema
        )
        return materialize_as_parquet(links, "links")


def _explode_signatures(docs: DataFrame) -> DataFrame:
    return docs.withColumn("signature", F.explode("signatures")).drop("signatures")


def _assign_anchors(distinct_docs: DataFrame) -> DataFrame:
    """Return ``id``, ``n_bytes`` and ``leader`` (the anchor's rarity and id) for documents that share a signature."""
    lookups = _explode_signatures(distinct_docs)
    leaders = aggregate_by_key(
        lookups,
        ["signature"],
        F.min(F.struct("rarity", "id")).alias("leader"),
        F.count("*").alias("n"),
    )
    with_leaders = lookups.join(leaders.filter("n > 1"), "signature")
    return with_leaders.groupBy("id").agg(
        F.max("n_bytes").alias("n_bytes"), F.min("leader").alias("leader")
    )


def _build_anchor_tiles(anchored: DataFrame, verifier: _CandidateVerifier) -> DataFrame:
    """Build one tile per slice of an anchor's documents, replicating the anchor into each tile."""
    members, slice_counts = verifier.sliced(
        anchored.withColumn("anchor", F.col("leader.id")), "anchor"
    )
    anchor_slices = slice_counts.selectExpr(
        "anchor AS id", "anchor", "explode(sequence(0, n_slices - 1)) AS slice"
    )
    anchors = anchor_slices.join(anchored.select("id", "n_bytes"), "id")
    assignments = anchors.unionByName(
        members.filter("id != anchor").select(anchors.columns)
    )
    return assignments.withColumns(
        {"label": F.col("id"), "tile": F.xxhash64("anchor", "slice")}
    )


def _build_cross_label_tiles(
    labelled: DataFrame, verifier: _CandidateVerifier
) -> DataFrame:
    """Build tiles that co-locate every pair of documents with a shared signature and different labels."""
    lookups = _explode_signatures(
        verifier.candidates.select("id", "signatures").join(labelled, "id")
    )
    is_unresolved = (F.min("label") != F.max("label")).alias("is_open")
    signature_anchors = aggregate_by_key(
        lookups, ["signature"], F.min("leader")["id"].alias("home"), is_unresolved
    )
    memberships = (
        lookups.join(signature_anchors.filter("is_open"), "signature")
        .select("id", "n_bytes", "label", "home")
        .distinct()
    )
    memberships = materialize_as_parquet(
        memberships.withColumn("settled", F.col("label") == F.col("home")), "visits"
    )
    members, slice_counts = verifier.sliced(memberships, "home", "settled")
    n_unsettled = F.expr("sum(if(settled, 0, n_slices)) AS n_loose")
    totals = aggregate_by_key(
        slice_counts, ["home"], n_unsettled, F.sum("n_slices").alias("n")
    )
    # Per anchor, unsettled slices are numbered first and paired with all slices. Two settled slices are never paired.
    assignments = members.join(totals, "home").selectExpr(
        "id",
        "n_bytes",
        "label",
        "home",
        "slice + if(settled, n_loose, 0) AS own",
        "explode(sequence(0, if(settled, n_loose, n) - 1)) AS other",
    )
    tile = F.xxhash64("home", F.least("own", "other"), F.greatest("own", "other"))
    return assignments.withColumns({"anchor": F.col("id"), "tile": tile})


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join with materialized candidates, from which ``groups`` or ``pairs`` can be computed."""

    id_column: str
    profiles: DataFrame
    copies: DataFrame
    anchored: DataFrame
    verifier: _CandidateVerifier

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        n_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
        slice_bytes: int = SLICE_BYTES,
    ) -> "JaccardJoin":
        """Build a join that links documents with Jaccard similarity of at least ``threshold``. Ids must be integers.

        Text is split on ASCII whitespace, with A to Z lowercased. A shingle set holds a document's distinct runs of
        ``n_words`` words as 64-bit fingerprints; a shorter document is one shingle. Threshold checks use integer
        arithmetic, and no link is lost to truncation or randomization. ``copies`` lists each ``id`` whose set equals
        that of a smaller id, with the smallest such id as its ``original``.

        Null texts and texts without words have no shingles and are never linked, nor are rows with a null id. Rows
        with the same id count as one document with the union of their links. Empty input gives empty results.
        """
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )
        fraction = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select(
            F.col(id_column).cast("long").alias("id"), utf8(text_column).alias("text")
        )
        with temporary_folder(
            docs.sparkSession, get_shared_folder(docs.sparkSession), "text-blocks"
        ) as folder:
            blocks = TextBlocks.pack(texts, f"{folder}/table", block_bytes)
            profiles = materialize_as_parquet(
                _build_document_profiles(blocks, n_words, fraction), "shingle-profiles"
            )

        valid_profiles = profiles.filter("id IS NOT NULL AND n_shingles > 0")
        originals = valid_profiles.groupBy("digest").agg(
            F.min("id").alias("original"), F.max("id").alias("last")
        )
        originals = materialize_as_parquet(
            originals.filter("original != last").drop("last"), "originals"
        )
        with_originals = valid_profiles.join(
            broadcast_if_small(originals, originals.count()), "digest", "left"
        )
        duplicates = with_originals.filter("id != original").select("id", "original")
        distinct_docs = with_originals.filter(
            "id = coalesce(original, id) AND size(signatures) > 0"
        )

        anchored = materialize_as_parquet(_assign_anchors(distinct_docs), "anchors")
        candidate_texts = texts.join(
            broadcast_if_small(anchored.select("id"), anchored.count()),
            "id",
            "left_semi",
        )
        signatures = distinct_docs.groupBy("id").agg(
            F.flatten(F.collect_set("signatures")).alias("signatures")
        )
        candidates = (
            candidate_texts.groupBy("id")
            .agg(F.collect_set("text").alias("texts"))
            .join(signatures, "id")
        )
        candidates = materialize_as_parquet(
            candidates.selectExpr("id", "signatures", "explode(texts) AS text"),
            "candidates",
        )
        return cls(
            id_column,
            profiles,
            duplicates,
            anchored,
            _CandidateVerifier(candidates, n_words, fraction, slice_bytes),
        )

    def groups(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        find_components = partial(
            self.verifier.compare,
            result=_SignatureIndex.components,
            schema=COMPONENTS_SCHEMA,
        )
        anchor_links = find_components(
            _build_anchor_tiles(self.anchored, self.verifier)
        )
        labelled = self.anchored.join(
            anchor_links.groupBy("id").agg(F.min("label").alias("label")), "id"
        )
        cross_label_links = find_components(
            _build_cross_label_tiles(labelled, self.verifier)
        )
        components = connected_components(
            self.copies.union(anchor_links.union(cross_label_links).drop("label"))
        )
        return self.profiles.join(
            components, F.col("id") == F.col("node"), "left"
        ).select(
            F.col("id").alias(self.id_column),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
        )

    def pairs(self) -> DataFrame:
        """Return ``id``, a greater ``other_id`` and ``similarity`` for each matching pair, excluding ``copies``.

        A cluster of n near duplicates produces about n * n / 2 pairs, so prefer ``groups`` where possible.
        """
        tiles = _build_cross_label_tiles(
            self.anchored.withColumn("label", F.col("id")), self.verifier
        )
        return self.verifier.compare(
            tiles, _SignatureIndex.pairs, PAIRS_SCHEMA
        ).distinct()


def drop_near_duplicates(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin.groups`` component, preserving all columns.

    Rows with a null id are kept. Rows with the same id are kept or dropped together.
    """
    groups = JaccardJoin.of(docs, n_words, threshold, id_column, text_column).groups()
    join_key = unique_column_name(docs, "unwanted")
    duplicates = groups.filter(F.col(id_column) != F.col("component_id")).select(
        F.col(id_column).alias(join_key)
    )
    duplicates = materialize_as_parquet(duplicates, "near-duplicates")
    return docs.join(
        broadcast_if_small(duplicates, duplicates.count()),
        F.col(id_column) == F.col(join_key),
        "left_anti",
    )
