"""Language identification with one character model per language and rejection of out-of-distribution texts.

The prediction is the language with the lowest cross-entropy per character. ``misfit`` is an outlier score: the excess
over that language's median cross-entropy, in bits, scaled down for short texts because of their higher variance.
Held-out labelled texts calibrate the medians and the rejection threshold, the ``1 - false_rejection_rate`` quantile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import to_struct_array
from barlytics.llm.kneser_ney import (
    CharacterModel,
    SortedHashArray,
    Symbols,
    cross_entropies,
)
from barlytics.llm.text import map_texts, text_or_empty, expand_struct
from barlytics.workspace import materialize_as_parquet

UNDETERMINED = "und"

ORDER = 4
SAMPLE_BYTES = 2_000_000
CALIBRATION_INTERVAL = 3
FALSE_REJECTION_RATE = 0.001
ALWAYS_KEPT_MISFIT = 1.0
ALWAYS_REJECTED_MISFIT = 4.0
SHORT_TEXT_SYMBOLS = 100

MAX_LANGUAGES = 2_000
MAX_MODEL_ENTRIES = 20_000_000

MODEL_SCHEMA = "lang string, share_keys binary, shares binary, backoff_keys binary, backoffs binary"
RESULT_TYPE = "struct<lang_pred: string, score: double, cross_entropy: double, misfit: double, rejected: boolean>"


def _sample_by_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's distinct texts in hash order until their cumulative size reaches ``sample_bytes``.

    A hash prefilter downsamples each language to a few times that size, so only those rows are shuffled and sorted.
    """
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    fraction = F.greatest(3 * sample_bytes / F.sum(F.length("text")), F.min("draw"))
    fractions = hashed.groupBy("lang").agg(fraction).limit(MAX_LANGUAGES + 1).collect()
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    fraction_by_language = F.create_map(
        *(F.lit(value) for pair in fractions or [("", 0.0)] for value in pair)
    )
    window = Window.partitionBy("lang").orderBy("draw")
    return (
        hashed.filter(F.col("draw") <= fraction_by_language[F.col("lang")])
        .distinct()
        .withColumn(
            "bytes_before", F.sum(F.length("text")).over(window) - F.length("text")
        )
        .withColumn(
            "calibrates", F.row_number().over(window) % CALIBRATION_INTERVAL == 0
        )
        .filter(F.col("bytes_before") < sample_bytes)
        .select("lang", "text", "calibrates")
    )


def _fit_models(texts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Fit one model per language in parallel, checking the size limit before collecting them to the driver."""

    def fit_language(group: pa.Table) -> pa.Table:
        model = CharacterModel.fit(Symbols.of(group["text"].combine_chunks(), order))
        arrays = [[array.tobytes()] for table in model for array in table]
        return pa.table(
            [group["lang"][:1], *arrays],
            ["lang", "share_keys", "shares", "backoff_keys", "backoffs"],
        )

    def deserialize(keys: bytes, values: bytes) -> SortedHashArray:
        return SortedHashArray(
            np.frombuffer(keys, np.uint64), np.frombuffer(values, np.float32)
        )

    models = materialize_as_parquet(
        texts.groupBy("lang").applyInArrow(fit_language, MODEL_SCHEMA),
        "character-models",
    )
    n_entries = (
        models.agg(
            F.sum(F.length("share_keys") + F.length("backoff_keys")) / 8
        ).first()[0]
        or 0
    )
    if n_entries > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"The models have over {MAX_MODEL_ENTRIES} entries: lower the order or sample_bytes"
        )
    return {
        row.lang: CharacterModel(deserialize(*row[1:3]), deserialize(*row[3:]))
        for row in sorted(models.collect())
    }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language ``models`` in alphabetical order, their median cross-entropies and the rejection threshold."""

    models: dict[str, CharacterModel]
    order: int
    typical: dict[str, float]
    greatest_misfit: float = np.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        sample_bytes: int = SAMPLE_BYTES,
        false_rejection_rate: float = FALSE_REJECTION_RATE,
        label_column: str = "lang",
        text_column: str = "text",
    ) -> "LanguageIdentifier":
        """Fit the identifier on labelled rows whose text contains at least one letter.

        Whole texts are deduplicated and sampled up to ``sample_bytes`` per language, including the text that crosses
        the limit. Every third text is held out for calibration. A language with no held-out texts never rejects.
        The threshold is clamped between ``ALWAYS_KEPT_MISFIT`` and ``ALWAYS_REJECTED_MISFIT``, so a small sample
        errs towards keeping texts and a few mislabelled texts cannot disable rejection.
        """
        text = text_or_empty(text_column)
        labelled = docs.filter(F.col(label_column).isNotNull() & text.rlike(r"\p{L}"))
        labelled = labelled.select(
            F.col(label_column).cast("string").alias("lang"),
            text.cast("binary").alias("text"),
        )
        sample = materialize_as_parquet(
            _sample_by_language(labelled, sample_bytes), "language-sample"
        )
        models = _fit_models(sample.filter("NOT calibrates"), order)
        holdout = sample.filter("calibrates")
        medians = dict(
            cls(models, order, {})
            .identify(holdout)
            .groupBy("lang")
            .agg(F.median("cross_entropy"))
            .collect()
        )
        predictions = cls(models, order, medians).identify(holdout)
        quantile = predictions.agg(
            F.percentile("misfit", 1 - false_rejection_rate)
        ).first()[0]
        return cls(
            models,
            order,
            medians,
            min(max(quantile or 0, ALWAYS_KEPT_MISFIT), ALWAYS_REJECTED_MISFIT),
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        symbols = Symbols.of(texts, self.order)
        languages = list(self.models) or [UNDETERMINED]
        entropies = (
            cross_entropies(list(self.models.values()), symbols)
            if self.models
            else np.zeros((len(texts), 1))
        )
        best_idx = entropies.argmin(axis=1)
        entropy = entropies.min(axis=1)
        length = symbols.per_text
        # Adjacent n-grams overlap, so a text has far fewer independent observations than characters.
        posterior = 1 / np.exp2(
            (entropy[:, None] - entropies) * length[:, None] / self.order
        ).sum(axis=1)
        medians = np.array(
            [self.typical.get(language, np.nan) for language in languages]
        )
        outlier_score = (
            (entropy - medians[best_idx]) * length / (length + SHORT_TEXT_SYMBOLS)
        )
        has_prediction = symbols.has_letter & bool(self.models)
        return to_struct_array(
            lang_pred=pa.array(languages)
            .take(pa.array(best_idx, mask=~has_prediction))
            .fill_null(UNDETERMINED),
            score=posterior * has_prediction,
            cross_entropy=pa.array(entropy, mask=~has_prediction),
            misfit=pa.array(
                outlier_score, mask=~has_prediction | np.isnan(outlier_score)
            ),
            rejected=~symbols.has_letter | (outlier_score > self.greatest_misfit),
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy``, ``misfit`` and ``rejected``, based only on the full text.

        ``score`` is the prediction's posterior probability among the trained languages. Ties break alphabetically.
        Null texts and texts without letters are ``und``, score 0 and are rejected. With no trained languages, all
        texts are ``und`` and those with a letter are kept. Duplicates are preserved; empty input gives empty output.
        """
        return expand_struct(docs, map_texts(self._judge, text_column, RESULT_TYPE))

    def drop_rejected(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that ``identify`` does not reject, with their columns unchanged."""
        return docs.filter(
            ~map_texts(self._judge, text_column, RESULT_TYPE)["rejected"]
        )
