"""Language identification using a bidirectional RNN that classifies each byte."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    get,
    lit,
    map_from_arrays,
    when,
)

from ledger_spark.llm.columns import annotate, filter_by_text, sanitized_text
from ledger_spark.llm.recurrent import ByteTagger
from ledger_spark.llm.texts import PAD, Tiles
from ledger_spark.llm.training import (
    Adam,
    Sample,
    SampleLimits,
    sample_balanced_indices,
    build_sample_candidates,
    draw_sample,
)

UNDETERMINED = "und"

# Texts are processed in batches of overlapping windows. Margins only warm up the hidden state.
_WINDOW, _MARGIN, _WINDOWS_AT_ONCE = 120, 4, 1024
_TRAINING_WINDOW = 32
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels."""

    languages: list[str]
    tagger: ByteTagger

    @classmethod
    def train(cls, sample: Sample, units: int, steps: int, seed: int) -> LanguageModel:
        """Train on randomly positioned text windows, balanced across languages."""
        rng = np.random.default_rng(seed)
        if not len(sample.texts):
            return cls([UNDETERMINED], ByteTagger(1, 1, rng))
        languages, class_ids = np.unique(sample.labels, return_inverse=True)
        tagger = ByteTagger(units, len(languages), rng)
        tiles = Tiles(sample.texts, _TRAINING_WINDOW, _MARGIN)
        optimizer = Adam(tagger.weights, _LEARNING_RATE, steps)
        for rows in sample_balanced_indices(class_ids, (steps, _WINDOWS_PER_STEP), rng):
            optimizer.step(tagger.gradients(tiles.pick(rows, rng).T, class_ids[rows]))
        return cls(languages.tolist(), tagger)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes (zeros if empty)."""
        sums = np.zeros((len(texts), len(self.languages)))
        interior = slice(_MARGIN, _MARGIN + _WINDOW)
        for text_indices, windows in Tiles(texts, _WINDOW, _MARGIN).groups(
            _WINDOWS_AT_ONCE
        ):
            symbols = np.ascontiguousarray(windows.T)
            byte_probs = self.tagger.probabilities(symbols)[interior]
            byte_probs *= (symbols[interior] != PAD)[:, None]
            np.add.at(sums, text_indices, byte_probs.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(n_bytes=12 << 20),
    units: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample capped by ``limits``.

    Rows with no language label or no letters are skipped. If no rows remain, the model classifies
    every text as undetermined.
    """
    valid_docs = docs.filter(sanitized_text().rlike(r"\p{L}"))
    sample = draw_sample(
        valid_docs,
        build_sample_candidates(valid_docs, col("lang").alias("label")),
        limits,
    )
    return LanguageModel.train(sample, units, steps, seed)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the per-language map ``lang_scores``.

    Null texts and texts with no letters get ``und`` with score 0. Ties are broken alphabetically.
    Texts are never truncated. All rows are preserved, including duplicates, and empty input gives
    empty output. Existing columns with the same names are overwritten.
    """

    def predict_batch(texts: pa.Array) -> list:
        return [model.probabilities(texts).tolist()]

    scores = col("lang_scores")
    languages = lit(model.languages)
    top_lang = get(languages, array_position(scores, array_max(scores)).cast("int") - 1)
    is_determined = sanitized_text().rlike(r"\p{L}") & (top_lang != UNDETERMINED)
    return annotate(docs, predict_batch, "lang_scores array<double>").withColumns(
        {
            "lang_pred": when(is_determined, top_lang).otherwise(UNDETERMINED),
            "score": when(is_determined, array_max(scores)).otherwise(0.0),
            "lang_scores": map_from_arrays(languages, scores),
        }
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

    Matching rows are returned unchanged. The defaults allow every language the model knows and keep
    texts split evenly between two languages. Undetermined texts are always dropped.
    """
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    is_accepted = col("lang_pred").isin(allowed) & (col("score") >= min_score)
    return filter_by_text(
        docs, lambda df: identify_languages(df, model).filter(is_accepted)
    )
