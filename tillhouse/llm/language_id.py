"""Language identification by the lowest cross-entropy per character, with rejection of texts that fit no language."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    median,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import segment_sums
from tillhouse.llm.kneser_ney import (
    CharacterModel,
    Models,
    ModelTable,
    count_ngrams,
    fit_models,
    models_as_table,
    models_of_table,
    ngrams,
    probabilities,
)
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed
from tillhouse.scratch import ScratchDirectory, short_lived_stages, stage
from tillhouse.sources.journal import Journal

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
# At this text length in symbols, sampling noise affects the cross-entropy about as much as topic and style do.
_NOISY_SYMBOLS = 100
_WORD_SYMBOLS = 5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one Kneser-Ney character model per language.

    Attributes:
        languages: The sorted language labels seen in training.
        models: One model per language. A model table has the lifetime of a staged table; use ``save`` to persist it.
        usual_bits: Median held-out cross-entropy for each language that had calibration texts.
        tolerance: Bits per symbol by which a long text may exceed the median before it is rejected.
    """

    languages: list[str]
    models: Models
    usual_bits: dict[str, float]
    tolerance: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        false_rejections: float = 0.001,
        min_tolerance: float = 1.0,
        calibration_folds: int = 10,
        max_ngrams: int = 2_000_000,
    ) -> Self:
        """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

        For calibration, a second set of models holds out one of ``calibration_folds``, assigned by text hash so that
        duplicates share a fold. The tolerance is set to reject the fraction ``false_rejections`` of that fold, but is
        at least ``min_tolerance``, since a small fold undersamples the tail. Models with more than ``max_ngrams`` in
        total are joined to the texts instead of being broadcast, which affects only performance.
        """
        train_df = train_df.select(col("lang").cast("string"), "text").dropna(
            subset=["lang"]
        )
        labels = train_df.select("lang").distinct().limit(_MAX_LANGUAGES + 1)
        languages = sorted(row.lang for row in labels.collect())
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {_MAX_LANGUAGES} values, so it can't be a language label"
            )
        if not languages:
            return cls([], [], {}, min_tolerance)

        # With n languages, the first n groups hold the full counts, and the next n exclude the held-out fold.
        held_out = pmod(xxhash64("text"), lit(calibration_folds)) == 0
        lang_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
        counts = count_ngrams(
            train_df, when(held_out, lang_idx).otherwise(lang_idx + len(languages))
        )
        groups = explode(array_distinct(array("group", col("group") % len(languages))))
        all_counts = (
            counts.withColumn("group", groups)
            .groupBy("group", "gram")
            .agg(F.sum("count").alias("count"))
        )
        scratch_dir = ScratchDirectory(train_df.sparkSession, "models")
        with short_lived_stages(train_df.sparkSession):
            models = fit_models(stage(all_counts), 2 * len(languages), max_ngrams)
            predictions = cls(
                languages, models[len(languages) :], {}, min_tolerance
            ).identify(train_df.filter(held_out))
            median_bits, tolerance = _calibrate(
                predictions.filter("lang_pred = lang"), false_rejections
            )
            models = models[: len(languages)]
            if isinstance(models, ModelTable):
                models = ModelTable(scratch_dir.store(models.weights), models.groups)
        return cls(languages, models, median_bits, max(tolerance, min_tolerance))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the identifier most recently saved in ``folder``."""
        state = Journal(spark, folder).state
        if "languages" not in state:
            raise FileNotFoundError(
                f"no language identifier has been saved in {folder}"
            )
        models = models_of_table(
            spark.read.parquet(state["models"]), len(state["languages"])
        )
        return cls(state["languages"], models, state["usual_bits"], state["tolerance"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models and their calibration, so that later crawls can be scored consistently without labels."""
        journal = Journal(spark, folder)
        models_path = journal.write(models_as_table(spark, self.models), "models")
        journal.commit(
            languages=self.languages,
            models=models_path,
            usual_bits=self.usual_bits,
            tolerance=self.tolerance,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add these columns, computed only from each row's full ``text``, replacing any of the same name.

        * ``lang_pred``: the language with the lowest cross-entropy; ties go to the first.
        * ``score``: its posterior probability given an average word of the text; low for mixed-language text.
        * ``cross_entropy`` in bits per symbol, and the number of ``symbols``.
        * ``rejected``: whether the text is an outlier even for the predicted language.

        A text that is null or has no letters is labelled ``und`` with score 0, and rejected. If no languages were
        trained, all other texts are also ``und``, but not rejected.
        """
        labels = [*self.languages, UNDETERMINED]

        def predict_language(models: list[CharacterModel], texts: pa.Array) -> Columns:
            bits, n_symbols = _code_lengths(models, texts)
            is_scorable = (n_symbols > 0) & (len(labels) > 1)
            min_bits = np.where(is_scorable, bits.min(axis=0), 0)
            odds = np.exp2((min_bits - bits) / np.maximum(n_symbols / _WORD_SYMBOLS, 1))
            score = is_scorable / np.maximum(odds.sum(axis=0), 1)
            language = pa.array(labels).take(
                np.where(is_scorable, bits.argmin(axis=0), len(labels) - 1)
            )
            return (
                language,
                score,
                pa.array(min_bits / np.maximum(n_symbols, 1), mask=~is_scorable),
                n_symbols,
            )

        schema = "lang_pred string, score double, cross_entropy double, symbols long"
        is_outlier = coalesce(
            _excess_cross_entropy(self.usual_bits) > self.tolerance, lit(False)
        )
        if isinstance(self.models, ModelTable):
            scored = self.models.with_computed(docs, predict_language, schema)
        else:
            models_bc = docs.sparkSession.sparkContext.broadcast(self.models)
            scored = with_computed(
                docs,
                sanitize_text(),
                lambda texts: predict_language(models_bc.value, texts),
                schema,
            )
        return scored.withColumn("rejected", (col("symbols") == 0) | is_outlier)


def _code_lengths(
    models: list[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return code lengths in bits per model and text, with a final sentinel row of infinity, and the text lengths."""
    grams, offsets = ngrams(texts)
    encoded = pa.array(grams).dictionary_encode()
    surprisals = -np.log2(probabilities(models, encoded.dictionary.to_numpy()))
    indices = encoded.indices
    positions = indices.to_numpy().astype(np.intp)
    bits = [
        segment_sums(surprisal.take(positions), offsets, np.float64)
        for surprisal in surprisals
    ]
    return np.array([*bits, np.full(len(texts), np.inf)]), np.diff(offsets)


def _excess_cross_entropy(median_bits: dict[str, float]) -> Column:
    """Return a text's cross-entropy minus its predicted language's median, scaled down for noisy short texts."""
    medians = map_from_arrays(
        lit(list(median_bits)), lit(list(median_bits.values()))
    ).cast("map<string, double>")
    noise = sqrt(1 + try_divide(lit(_NOISY_SYMBOLS), "symbols"))
    return (col("cross_entropy") - medians[col("lang_pred")]) / noise


def _calibrate(
    correct_predictions: DataFrame, false_rejections: float
) -> tuple[dict[str, float], float]:
    """Return median cross-entropy per language, and the tolerance. Rounding bounds memory use of exact percentiles."""
    scores = stage(
        correct_predictions.select("lang_pred", "cross_entropy", "symbols").dropna()
    )
    median_bits = dict(
        scores.groupBy("lang_pred").agg(median(F.round("cross_entropy", 3))).collect()
    )
    (tolerance,) = scores.agg(
        percentile(F.round(_excess_cross_entropy(median_bits), 3), 1 - false_rejections)
    ).first()
    return median_bits, tolerance or 0.0
