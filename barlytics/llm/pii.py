"""Detects and masks PII: email and IP addresses, card and phone numbers, and names after a title.

A semi-Markov conditional random field segments the text. It is trained on corpus passages labelled by the regex
patterns, and on synthetic passages with other formats. Validated pattern matches are always kept; predicted spans are
added only if they overlap none of them. Documents are scanned within their partitions, without a shuffle.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import chunk_slices, parent_indices
from barlytics.llm.pii_examples import generate_passages
from barlytics.llm.pii_features import TRIGGER_PATTERN, Tokens, extract_passages
from barlytics.llm.pii_patterns import Span, find_pattern_spans
from barlytics.llm.semi_crf import Example, SemiCRF
from barlytics.llm.text import decoded, map_texts, utf8

KINDS = ("email", "ip", "card", "phone", "person")

SAMPLED_DOCUMENTS = 20_000
CORPUS_PASSAGES = 300
GENERATED_PASSAGES = 1500
MAX_TRAINING_PASSAGE_LENGTH = 400
BATCH_PASSAGES = 64
EPOCHS = 3
CHARACTERS_PER_BATCH = 1 << 15

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "by_pattern": pa.bool_(),
}

LabelledPassage = tuple[str, list[Span]]


def _filter_texts_with_triggers(texts: pa.Array) -> dict[int, str]:
    """Return the texts that contain a trigger, keyed by row index. Every pattern match also contains a trigger."""
    rows = np.flatnonzero(
        pc.match_substring_regex(
            texts.cast(pa.binary()).view(pa.string()), TRIGGER_PATTERN.pattern
        )
    )
    return dict(zip(rows.tolist(), decoded(texts.take(rows))))


def _extract_training_passages(texts: pa.Array) -> pa.Array:
    passages_by_row = {
        row: [passage.text for passage in extract_passages(text)]
        for row, text in _filter_texts_with_triggers(texts).items()
    }
    return pa.array(map(passages_by_row.get, range(len(texts))), pa.list_(pa.string()))


def _to_training_example(labelled_passages: Sequence[LabelledPassage]) -> Example:
    """Build a training example, skipping spans that are not candidate segments or that overlap an earlier span."""
    tokens = Tokens.of([text for text, _ in labelled_passages])
    lattice = tokens.lattice()
    locations = (
        parent_indices(np.diff(tokens.bounds))[lattice.last],
        tokens.starts[lattice.first],
        tokens.ends[lattice.last],
    )
    candidate_by_location = {
        location: index
        for index, location in enumerate(
            zip(*(column.tolist() for column in locations))
        )
    }
    entities = []
    for passage_id, (_, spans) in enumerate(labelled_passages):
        prev_end = 0
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if start >= prev_end and (passage_id, start, end) in candidate_by_location:
                entities.append(
                    (
                        candidate_by_location[passage_id, start, end],
                        KINDS.index(kind) + 1,
                    )
                )
                prev_end = end
    return Example(lattice, *np.array(entities, np.int64).reshape(-1, 2).T)


@dataclass(frozen=True)
class PersonalDataFinder:
    model: SemiCRF

    @classmethod
    def from_passages(
        cls, labelled_passages: Iterable[LabelledPassage], epochs: int = EPOCHS
    ) -> "PersonalDataFinder":
        """Train on short, non-blank texts, each labelled with all of its ground-truth spans."""
        shuffled = list(labelled_passages)
        random.Random(0).shuffle(shuffled)
        return cls(
            SemiCRF.fit(
                [
                    _to_training_example(batch)
                    for batch in batched(shuffled, BATCH_PASSAGES)
                ],
                len(KINDS) + 1,
                epochs,
            )
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        corpus_passages: int = CORPUS_PASSAGES,
        generated: int = GENERATED_PASSAGES,
        text_column: str = "text",
    ) -> "PersonalDataFinder":
        """Train on ``generated`` synthetic passages and at most ``corpus_passages`` distinct short corpus passages.

        Corpus passages come from about ``SAMPLED_DOCUMENTS`` documents, sampled by text hash. They provide in-domain
        contexts and non-PII numbers. If the corpus is empty, only the synthetic passages are used.
        """
        sampled_docs = docs.filter(
            F.pmod(F.xxhash64(utf8(text_column)), F.lit(docs.count() + 1))
            < SAMPLED_DOCUMENTS
        )
        passage_column = F.explode(
            map_texts(_extract_training_passages, text_column, "array<string>")
        ).alias("passage")
        short_passages = (
            sampled_docs.select(passage_column)
            .filter(F.length("passage") <= MAX_TRAINING_PASSAGE_LENGTH)
            .distinct()
        )
        sample = (
            short_passages.orderBy(F.xxhash64("passage"))
            .limit(corpus_passages)
            .collect()
        )
        return cls.from_passages(
            [
                *((text, find_pattern_spans(text)) for (text,) in sample),
                *generate_passages(generated),
            ]
        )

    def _model_spans(self, texts: dict[int, str]) -> Iterator[tuple[int, Span]]:
        passages = [
            (row, passage)
            for row, text in texts.items()
            for passage in extract_passages(text)
        ]
        for batch in (
            passages[chunk]
            for chunk in chunk_slices(
                [len(passage.text) for _, passage in passages], CHARACTERS_PER_BATCH
            )
        ):
            tokens = Tokens.of([passage.text for _, passage in batch])
            passage_ids = parent_indices(np.diff(tokens.bounds))
            for first, last, label in self.model.decode(tokens.lattice()):
                row, (_, offset, core) = batch[passage_ids[first]]
                if (start := offset + int(tokens.starts[first])) in core:
                    yield row, Span(
                        KINDS[label - 1], start, offset + int(tokens.ends[last])
                    )

    def _spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        candidate_texts = _filter_texts_with_triggers(texts)
        spans = [[] for _ in range(len(texts))]
        is_covered = {}
        for row, text in candidate_texts.items():
            is_covered[row] = np.zeros(len(text), bool)
            for span in find_pattern_spans(text):
                spans[row].append((*span, True))
                is_covered[row][span.start : span.end] = True
        for row, span in self._model_spans(candidate_texts):
            if not is_covered[row][span.start : span.end].any():
                spans[row].append((*span, False))
                is_covered[row][span.start : span.end] = True
        return [
            sorted(row_spans, key=lambda span: (KINDS.index(span[0]), span[1]))
            for row_spans in spans
        ]

    def _listed(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._spans(texts), pa.list_(pa.struct(SPAN_FIELDS)))

    def _masked(self, texts: pa.Array) -> pa.Array:
        masked = []
        for text, spans in zip(decoded(texts), self._spans(texts)):
            parts, prev_end = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
                if start >= prev_end:
                    parts += [text[prev_end:start], f"<{kind.upper()}>"]
                prev_end = max(prev_end, end)
            masked.append("".join([*parts, text[prev_end:]]))
        return pa.array(masked, pa.string())

    def find(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``personal_data`` column with each span's ``kind``, ``start``, ``end`` and ``by_pattern`` flag.

        Offsets are in code points and ends are exclusive. Spans are ordered by ``KINDS`` and then by start, and those
        of different patterns may overlap. Ties favour the segmentation without an entity. A null or empty text has no
        spans. Each text is processed independently, so duplicate rows are preserved and empty input gives empty output.
        """
        return docs.withColumn(
            "personal_data", map_texts(self._listed, text_column, SPANS_TYPE)
        )

    def mask(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span from ``find`` with a tag such as ``<EMAIL>``, merging overlaps and preserving nulls."""
        masked = map_texts(self._masked, text_column, "string")
        return docs.withColumn(
            text_column, F.when(F.col(text_column).isNotNull(), masked)
        )
