"""Predict delay risk and berth hours for arriving vessels.

Both models are L2-regularised regressions on features known at arrival. Features are categorical tokens such as
``port=3``, so the training calls aggregate to one weighted row per feature set, and the solver iterates over those rows
instead of the fact table. Null or unseen features are ignored, so every call gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from quaymark.model.tables import TERMINALS, VESSELS
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join, join_dimensions
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

_COMMON_PREDICTORS = {
    "port": "port_key",
    "size_class": "ship_size_class_key",
    "vessel_kind": "vessel_type",
}
_DELAY_PREDICTORS = {
    **_COMMON_PREDICTORS,
    "carrier": "carrier_key",
    "route": "route_key",
    "port_season": "concat(port_key, '/', pmod(month, 12) div 3)",
    "weekend": "weekday(arrival_datetime) >= 5",
    "vessel_decade": "built_year div 10",
}
_BERTH_PREDICTORS = {
    **_COMMON_PREDICTORS,
    "terminal": "terminal_key",
    "cranes": "crane_count",
    "port_season": "concat(port_key, '/', pmod(month, 12) div 3)",
    "vessel_weight": "round(2 * log2(deadweight_tonnes))",
}

# Both solvers iterate over sparse vectors, so they support any number of features.
_SOLVER = {"standardization": False, "tol": 1e-9, "maxIter": 300, "weightCol": "calls"}

# L2 regularisation strengths. Each is divided by the number of training calls, so it weakens as the data grows.
_DELAY_PENALTY = 7.0
_BERTH_PENALTY = 5.0


def predict_delay_risk(warehouse: Warehouse, from_year: int) -> DataFrame:
    """Predict ``delay_probability`` for each call recorded in ``from_year`` or later, training on earlier calls."""
    estimator = LogisticRegression(family="binomial", **_SOLVER)
    label = "if(is_delayed IN (0, 1), is_delayed, NULL)"
    predictions = _fit_and_predict(
        warehouse, from_year, _DELAY_PREDICTORS, label, estimator, _DELAY_PENALTY
    )
    return predictions.selectExpr(
        "port_call_id", "is_delayed", "round(prediction, 6) AS delay_probability"
    )


def predict_berth_hours(warehouse: Warehouse, from_year: int) -> DataFrame:
    """Return ``predicted_berth_hours`` for each call recorded in ``from_year`` or later, training on earlier calls.

    The label is log-transformed, so effects are multiplicative and the prediction is a positive, typical duration.
    """
    estimator = LinearRegression(solver="l-bfgs", **_SOLVER)
    predictions = _fit_and_predict(
        warehouse,
        from_year,
        _BERTH_PREDICTORS,
        "ln(at_berth_hours)",
        estimator,
        _BERTH_PENALTY,
    )
    return predictions.selectExpr(
        "port_call_id",
        "at_berth_hours",
        "exp(round(prediction, 6)) AS predicted_berth_hours",
    )


def _fit_and_predict(
    warehouse: Warehouse,
    from_year: int,
    predictors: dict[str, str],
    label: str,
    estimator: Estimator,
    penalty: float,
) -> DataFrame:
    """Fit on calls before ``from_year`` and score the rest. Predict a constant if labels are identical or absent."""
    training_df = _build_arrival_features(
        warehouse, f"year < {from_year} AND {label} IS NOT NULL", predictors
    )
    scoring_df = _build_arrival_features(warehouse, f"year >= {from_year}", predictors)
    is_classifier = isinstance(estimator, LogisticRegression)
    # Classification needs one row per feature set and class; regression only needs the mean label per feature set.
    outcomes = training_df.withColumn(
        "outcome", F.expr(label if is_classifier else "0")
    )
    with Scratch(warehouse.spark) as scratch:
        weighted_df = scratch.keep(
            summarise(
                outcomes, ["traits", "outcome"], label=f"avg({label})", calls="count(*)"
            )
        )
        call_count, min_label, max_label = weighted_df.selectExpr(
            "sum(calls)", "min(label)", "max(label)"
        ).first()
        if min_label == max_label:
            return scoring_df.withColumn("prediction", lit(min_label or 0.0))
        vocab_size = weighted_df.select(explode("traits")).distinct().count()
        encoder = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=vocab_size
        )
        predictions = (
            Pipeline(stages=[encoder, estimator.setRegParam(penalty / call_count)])
            .fit(weighted_df)
            .transform(scoring_df)
        )
    return (
        predictions.withColumn("prediction", vector_to_array("probability")[1])
        if is_classifier
        else predictions
    )


def _build_arrival_features(
    warehouse: Warehouse, where: str, predictors: dict[str, str]
) -> DataFrame:
    vessels = warehouse.table(VESSELS).select(
        "vessel_key", "vessel_type", "built_year", "deadweight_tonnes"
    )
    calls = join_dimensions(
        lookup_join(
            warehouse.calls(where=where),
            vessels,
            "vessel_key",
            "left",
            row_id="port_call_id",
        ),
        warehouse.table(TERMINALS).select("terminal_key", "crane_count"),
        how="left",
    )
    features_sql = ", ".join(
        f"concat('{name}=', string({expr}))" for name, expr in predictors.items()
    )
    return calls.selectExpr(
        "port_call_id",
        "is_delayed",
        "at_berth_hours",
        f"array_compact(array({features_sql})) AS traits",
    )
