"""Imputation for the three known gaps in the source: pending accruals, site types and final carrier types.

Each model is trained on closed quarters only. Labeled rows from the current quarter are scored as
``held_out``, so every run shows how reliable its predictions are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import LEGS, Legs
from haulbook.functions.measures import amount_sum, safe_divide
from haulbook.layout import CHARGE_KEY, ITEM_KEY, LINE_KEY, QUARTER
from haulbook.models.peers import fit_mode, fit_median
from haulbook.operators.scope import filter_legs
from haulbook.operators.summaries import union_by_name
from haulbook.sources.workspace import materialize

ACCRUAL_FEATURES = (("carrier_code", "leg_type"), ("carrier_code",), ("leg_type",))
CARRIER_TYPE_FEATURES = (
    ("carrier_code", "delivery_type"),
    ("carrier_code",),
    ("delivery_type",),
)
SITE_TYPE_FEATURES = (
    ("source_city", "carrier_sg", "is_domestic"),
    ("source_city", "carrier_sg"),
    ("source_city", "is_domestic"),
    ("source_country", "is_domestic"),
)


def _split_training_rows(
    df: DataFrame, has_label: Column, unlabeled_kind: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training rows and rows to score, tagging the latter with ``row_kind``."""
    is_training = (has_label & (F.col("rolling_quarter") < 0)).eqNullSafe(True)
    row_kind = F.when(has_label, "held_out").otherwise(unlabeled_kind)
    return df.filter(is_training), df.filter(~is_training).withColumn(
        "row_kind", row_kind
    )


def _score_accruals(charges: DataFrame, min_peers: int) -> DataFrame:
    rated_charges = charges.filter("rated_cost_usd IS NOT NULL")
    training_df, scoring_df = _split_training_rows(
        rated_charges, F.isnotnull("accrual_cost_usd"), "pending"
    )
    markup = safe_divide("accrual_cost_usd", "rated_cost_usd") - 1
    model = fit_median(
        training_df.filter("rated_cost_usd <> 0"), markup, ACCRUAL_FEATURES, min_peers
    )
    estimate = F.col("rated_cost_usd") * (1 + F.coalesce("prediction", F.lit(0.0)))
    return model.predict(scoring_df).withColumn("estimated_accrual_usd", estimate)


def pending_accrual_estimate(charges: DataFrame, min_peers: int = 10) -> DataFrame:
    """Estimate each accrual by applying the median markup for its carrier and leg to the contracted cost."""
    return _score_accruals(charges, min_peers).select(
        *CHARGE_KEY,
        "row_kind",
        "rated_cost_usd",
        "accrual_cost_usd",
        "estimated_accrual_usd",
    )


def expected_cost_by_quarter(charges: DataFrame, min_peers: int = 10) -> DataFrame:
    """Return posted accruals, estimated pending accruals and their total, grouped by the charge's quarter."""
    pending_charges = _score_accruals(charges, min_peers).filter("row_kind = 'pending'")
    return (
        union_by_name(
            [
                charges.select(QUARTER, "accrual_cost_usd"),
                pending_charges.select(QUARTER, "estimated_accrual_usd"),
            ]
        )
        .groupBy(QUARTER)
        .agg(
            amount_sum("accrual_cost_usd", "posted_usd"),
            F.count("estimated_accrual_usd").alias("pending_charges"),
            F.expr("coalesce(sum(estimated_accrual_usd), 0D) AS pending_usd"),
        )
        .withColumn("expected_usd", F.col("posted_usd") + F.col("pending_usd"))
    )


def final_carrier_type_inference(
    charges: DataFrame, legs: Legs = LEGS, min_peers: int = 2
) -> DataFrame:
    """Predict a final leg's carrier type as the most frequent one for that carrier and delivery type."""
    known_type = F.nullif(F.upper(F.trim("carrier_type")), F.lit(""))
    final_legs = filter_legs(charges, legs.final_leg.codes).withColumn(
        "known_type", known_type
    )
    training_df, scoring_df = _split_training_rows(
        final_legs, F.isnotnull("known_type"), "blank"
    )
    model = fit_mode(training_df, "known_type", CARRIER_TYPE_FEATURES, min_peers)
    return model.predict(scoring_df).selectExpr(
        *LINE_KEY,
        "charge_name",
        "carrier_code",
        "row_kind",
        "known_type",
        "prediction AS predicted_type",
    )


def ship_point_type_inference(items: DataFrame, min_peers: int = 1) -> DataFrame:
    """Predict the ship-point type from an item's origin and carrier. The site code is not used as a feature."""
    output_cols = (*ITEM_KEY, "row_kind", "ship_point", "ship_point_type")
    features_df = items.selectExpr(
        *ITEM_KEY,
        "ship_point",
        "ship_point_type",
        "rolling_quarter",
        "source_city",
        "source_country",
        "carrier_sg",
        "source_country = dest_country AS is_domestic",
    )
    # Materializing these few columns is cheaper than pivoting the charges for training and again for scoring.
    training_df, scoring_df = _split_training_rows(
        materialize(features_df, "site-features"),
        F.col("ship_point_type") != "",
        "untyped",
    )
    model = fit_mode(training_df, "ship_point_type", SITE_TYPE_FEATURES, min_peers)
    return model.predict(scoring_df).selectExpr(
        *output_cols, "prediction AS predicted_type", "confidence"
    )
