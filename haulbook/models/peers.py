"""Peer-group prediction. A row's peers are the training rows that share its values for a feature set.

Feature sets are tried from most to least specific, and a row with too few peers in all of them falls back
to the global prediction. Training is a single counting pass, so it scales like any aggregation, and its
result does not depend on row order or partitioning. Every prediction can be explained to the person
reviewing it, e.g. "N shipments from this city with this carrier came from a hub".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.joins import join_lookup
from haulbook.sources.workspace import materialize

FeatureSets = Sequence[Sequence[str]]


@dataclass(frozen=True)
class PeerModel:
    """A fitted model: one ``prediction`` and ``confidence`` per feature set and combination of feature values."""

    feature_sets: FeatureSets
    answers: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence``, which are null only if there were no training rows."""
        prediction_cols = [
            f"_answer_{level}" for level in range(len(self.feature_sets))
        ]
        for name, features in zip(prediction_cols, self.feature_sets):
            lookup_df = self._answers_for(features).select(
                *features, F.struct("prediction", "confidence").alias(name)
            )
            df = join_lookup(df, lookup_df, features, null_safe=True)
        scored_df = df.withColumn(
            "_answer", F.coalesce(*prediction_cols, self._overall_answer())
        )
        return scored_df.select("*", "_answer.*").drop("_answer", *prediction_cols)

    def _answers_for(self, features: Sequence[str]) -> DataFrame:
        return self.answers.filter(
            F.col("feature_set") == _grouping_id(self.feature_sets, features)
        )

    def _overall_answer(self) -> Column:
        global_df = self._answers_for(()).select("prediction", "confidence")
        values = zip(global_df.first() or (None, None), global_df.schema)
        return F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in values
            )
        )


def fit_mode(
    training_df: DataFrame, label: str, feature_sets: FeatureSets, min_peers: int
) -> PeerModel:
    """Fit a model that predicts the most frequent label in each peer group.

    Ties go to the smallest label. Confidence is the label's smoothed share of the group.
    """
    mode_label = F.min(F.struct((-F.col("votes")).alias("against"), "label"))["label"]
    predictions = (
        _count_labels(training_df, F.col(label), feature_sets)
        .groupBy("feature_set", *_distinct_features(feature_sets))
        .agg(
            mode_label.alias("prediction"),
            ((F.max("votes") + 1) / (F.sum("votes") + 2)).alias("confidence"),
            F.sum("votes").alias("peers"),
        )
    )
    return _build_model(predictions, feature_sets, min_peers)


def fit_median(
    training_df: DataFrame,
    value: Column,
    feature_sets: FeatureSets,
    min_peers: int,
    precision: float = 0.001,
) -> PeerModel:
    """Fit a model that predicts each peer group's median, which is robust to outliers.

    Values are binned at roughly the given relative ``precision``, which limits each group's histogram to a few
    thousand rows regardless of group size.
    """
    group_cols = ["feature_set", *_distinct_features(feature_sets)]
    binned_value = F.sinh(F.round(F.asinh(value) / precision) * precision)
    cumulative_window = Window.partitionBy(*group_cols).orderBy("label")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predictions = (
        _count_labels(training_df, binned_value, feature_sets)
        .withColumns(
            {
                "reached": F.sum("votes").over(cumulative_window),
                "peers": F.sum("votes").over(group_window),
            }
        )
        .filter("2 * reached >= peers")
        .groupBy(*group_cols, "peers")
        .agg(
            F.min("label").alias("prediction"),
            F.lit(None).cast("double").alias("confidence"),
        )
    )
    return _build_model(predictions, feature_sets, min_peers)


def _distinct_features(feature_sets: FeatureSets) -> list[str]:
    return list(dict.fromkeys(name for features in feature_sets for name in features))


def _grouping_id(feature_sets: FeatureSets, features: Sequence[str]) -> int:
    """Compute Spark's ``grouping_id`` for a grouping set: one bit per column, set if the column is excluded."""
    return int(
        "".join(
            "0" if name in features else "1"
            for name in _distinct_features(feature_sets)
        ),
        2,
    )


def _count_labels(
    training_df: DataFrame, label: Column, feature_sets: FeatureSets
) -> DataFrame:
    features = _distinct_features(feature_sets)
    return (
        training_df.groupBy(*features, label.alias("label"))
        .agg(F.count("*").alias("votes"))
        .groupingSets(
            [[*feature_set, "label"] for feature_set in (*feature_sets, ())],
            "label",
            *features,
        )
        .agg(F.grouping_id().alias("feature_set"), F.sum("votes").alias("votes"))
    )


def _build_model(
    predictions: DataFrame, feature_sets: FeatureSets, min_peers: int
) -> PeerModel:
    is_global = F.col("feature_set") == _grouping_id(feature_sets, ())
    return PeerModel(
        feature_sets,
        materialize(
            predictions.filter((F.col("peers") >= min_peers) | is_global), "peer-model"
        ),
    )
