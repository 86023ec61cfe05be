"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are the densities of abusive words, their proximity to second-person pronouns, and the
rates of uppercase letters, punctuation and obfuscated words. Apart from a short English list, the
abusive words are learned from the labels, in any language.

Training is cross-fitted twice over the same folds. Each training text is featurized with a lexicon
learned from the other folds, so the trees see the same densities as they will on unseen texts, and
the calibration is fitted on out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    btrim,
    col,
    desc,
    expr,
    length,
    lit,
    log,
    pmod,
    when,
)

from gridmatch.llm.frames import with_arrow_columns, use_small_batches, sanitized_text
from gridmatch.llm.labels import sample_labelled_texts
from gridmatch.llm.toxicity_features import (
    WEAK,
    Lexicon,
    count_terms,
    extract_dense_features,
    extract_arrow_features,
)
from gridmatch.llm.trees import Calibration, TreeEnsemble, fit_boosted

_NUM_FOLDS = 5
# Additive smoothing: each term gets this pseudo-count, split at the overall toxicity rate.
_PRIOR_VOTES = 2
_MIN_TOXIC_VOTES = 2
_MAX_TERM_LENGTH = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A small, picklable fitted toxicity classifier."""

    lexicon: Lexicon
    trees: TreeEnsemble
    calibration: Calibration

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration(
            self.trees.predict(extract_dense_features(texts, self.lexicon))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full ``text``, in one pass without a shuffle.

    A null text is scored as an empty string. Rows are scored independently, so duplicates get equal
    scores and empty input produces empty output. An existing ``toxicity`` column is replaced; all
    other columns are preserved.
    """
    return with_arrow_columns(
        docs, lambda texts: [model.predict(texts)], "toxicity double", sanitized_text()
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit the classifier. If there are no usable labels, the model scores every text as 0.

    :param labels: ``doc_id`` and the ``label`` column; see :func:`labels.sample_labelled_texts`.
    :param max_rows: maximum size of the labelled sample, whose features are collected to the driver.
    :param max_terms: maximum lexicon size; the terms with the highest toxic counts are kept.
    """
    sample = sample_labelled_texts(docs, labels, label, max_rows)
    sample = sample.withColumn("fold", pmod("draw", lit(_NUM_FOLDS)))
    *fold_lexicons, lexicon = _fit_lexicons(sample, max_terms)
    featurize = partial(_extract_out_of_fold_features, fold_lexicons)
    features_df = with_arrow_columns(
        sample, featurize, "features array<double>", col("text"), col("fold")
    )
    train_table = features_df.drop("text").orderBy("draw").limit(max_rows).toArrow()

    n_features = extract_dense_features(pa.array([""]), lexicon).shape[1]
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    is_toxic = train_table["label"].to_numpy().astype(float)
    folds = train_table["fold"].to_numpy()
    margins = np.zeros(len(train_table))
    for is_holdout in (folds == fold for fold in range(_NUM_FOLDS)):
        margins[is_holdout] = fit_boosted(
            features[~is_holdout], is_toxic[~is_holdout]
        ).predict(features[is_holdout])
    calibration = Calibration.fit(margins, is_toxic)
    return ToxicityModel(lexicon, fit_boosted(features, is_toxic), calibration)


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    use_small_batches(sample.sparkSession)
    (toxic_rate,) = sample.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()
    grouped = sample.selectExpr("text", "2 * fold + int(label) AS group")
    term_counts = grouped.mapInArrow(
        partial(count_terms, 2 * _NUM_FOLDS), "term string, counts array<int>"
    )

    def sum_counts(label: int, holdout_fold: int | None = None) -> Column:
        groups = (
            2 * fold + label for fold in range(_NUM_FOLDS) if fold != holdout_fold
        )
        return expr(" + ".join(f"sum(counts[{group}])" for group in groups))

    def compute_log_odds(holdout_fold: int | None) -> Column:
        toxic_count = sum_counts(1, holdout_fold)
        clean_count = sum_counts(0, holdout_fold)
        odds = (toxic_count / toxic_rate + _PRIOR_VOTES) / (
            clean_count / (1 - toxic_rate) + _PRIOR_VOTES
        )
        return when(toxic_count >= _MIN_TOXIC_VOTES, log(odds)).otherwise(0)

    weights = array(*map(compute_log_odds, [*range(_NUM_FOLDS), None]))
    top_terms = (
        term_counts.where(length(btrim("term", lit("*"))).between(1, _MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(weights.alias("weights"), sum_counts(1).alias("toxic"))
        .where(array_max("weights") >= WEAK)
        .orderBy(desc("toxic"), "term")
        .limit(max_terms)
        .toArrow()
    )
    weight_matrix = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    terms = top_terms["term"].combine_chunks()
    return [
        Lexicon(terms.filter(column >= WEAK), column[column >= WEAK])
        for column in weight_matrix.T
    ]


def _extract_out_of_fold_features(
    lexicons: list[Lexicon], texts: pa.Array, folds: pa.Array
) -> list[pa.Array]:
    fold_indices = [
        np.flatnonzero(folds.to_numpy() == fold) for fold in range(len(lexicons))
    ]
    fold_features = [
        extract_arrow_features(texts.take(rows), lexicon)
        for rows, lexicon in zip(fold_indices, lexicons)
    ]
    return [
        pa.concat_arrays(fold_features).take(np.argsort(np.concatenate(fold_indices)))
    ]
