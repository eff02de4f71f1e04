"""Tests that the models beat simple baselines on the holdout year without leaking that year's labels."""

from __future__ import annotations

import math

import pytest

from quaymark.model.tables import CALLS, MOVEMENTS, PORTS
from quaymark.plans.predictions.queries import (
    berth_hours_model,
    delay_risk_model,
    monthly_teu_forecast,
)
from tests.building import call, movement, make_port
from tests.comparing import collect_as_dict, connect_duckdb, collect_sorted_tuples


def compute_baseline_loss_ratio(
    data_dir: str,
    predictions_df,
    label_col: str,
    filter_sql: str,
    group_col: str,
    loss_sql: str,
) -> float:
    """Return the model's mean loss divided by that of a baseline predicting the training mean per ``group_col``.

    ``loss_sql`` is a SQL expression over ``miss``, the residual.
    """
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "predictions",
            predictions_df.toDF("port_call_id", label_col, "predicted").toArrow(),
        )
        connection.execute(f"CREATE MACRO loss(miss) AS {loss_sql}")
        sql = f"""WITH past AS (SELECT DISTINCT * FROM fact_port_calls WHERE year < 2024 AND {filter_sql})
            SELECT avg(loss({label_col} - predicted))
                / avg(loss({label_col} - coalesce(usual, (SELECT avg({label_col}) FROM past))))
            FROM predictions JOIN (SELECT DISTINCT port_call_id, {group_col} FROM fact_port_calls) USING (port_call_id)
            LEFT JOIN (SELECT {group_col}, avg({label_col}) AS usual FROM past GROUP BY 1) USING ({group_col})
            WHERE {filter_sql}"""
        return connection.sql(sql).fetchall()[0][0]


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 1.05), ("sf0.1", 1)])
def test_delay_risk_model_beats_port_mean_baseline_given_enough_calls(
    spark, data_root, scale, bound
):
    data_dir = str(data_root / scale)
    predictions_df = delay_risk_model(spark, data_dir)
    assert (
        compute_baseline_loss_ratio(
            data_dir,
            predictions_df,
            "is_delayed",
            "is_delayed IN (0, 1)",
            "port_key",
            "miss ^ 2",
        )
        < bound
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_berth_hours_model_beats_size_class_mean_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    label_col = "at_berth_hours"
    predictions_df = berth_hours_model(spark, data_dir)
    assert (
        compute_baseline_loss_ratio(
            data_dir,
            predictions_df,
            label_col,
            f"{label_col} > 0",
            "ship_size_class_key",
            "abs(miss)",
        )
        < 1
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    forecast_df = monthly_teu_forecast(spark, str(data_root / scale))
    ((forecast_error, baseline_error),) = collect_sorted_tuples(
        forecast_df,
        "sum(abs(forecast_teu - actual_teu))",
        "sum(abs(previous_year_teu - actual_teu))",
    )
    assert forecast_error < baseline_error


@pytest.mark.parametrize(
    ("model", "column", "highest"),
    [
        (delay_risk_model, "delay_probability", 1),
        (berth_hours_model, "predicted_berth_hours", math.inf),
    ],
)
def test_every_holdout_call_is_scored_without_label_leakage(
    spark, awkward, awkward_dir, folder_of, model, column, highest
):
    outcome_overrides = {
        "is_delayed": 1,
        "at_berth_hours": 500,
        "turnaround_hours": 600,
        "departure_datetime": None,
    }
    modified_calls = [
        {**row, **outcome_overrides} if row["year"] >= 2024 else row
        for row in awkward[CALLS]
    ]
    predictions = collect_as_dict(model(spark, awkward_dir), "port_call_id", column)
    assert set(predictions) == {
        row["port_call_id"] for row in modified_calls if row["year"] >= 2024
    }
    assert all(0 < value < highest for value in predictions.values())
    assert (
        collect_as_dict(
            model(spark, folder_of({**awkward, CALLS: modified_calls})),
            "port_call_id",
            column,
        )
        == predictions
    )


@pytest.mark.parametrize("model", [delay_risk_model, berth_hours_model])
def test_rarest_category_of_high_cardinality_feature_affects_prediction(
    spark, folder_of, model
):
    train_calls = [call(i, port_key=i // 2, is_delayed=i % 2) for i in range(4400)]
    rare_call = call(5000, port_key=-1, is_delayed=1, at_berth_hours=500)
    holdout_calls = [
        call(6000, port_key=-1, year=2024),
        call(6001, port_key=-2, year=2024),
    ]
    (*_, seen_prediction), (*_, unseen_prediction) = collect_sorted_tuples(
        model(spark, folder_of({CALLS: [*train_calls, rare_call, *holdout_calls]}))
    )
    assert seen_prediction > unseen_prediction * 1.01


def test_models_handle_empty_training_data_and_constant_labels(spark, folder_of):
    no_history_dir = folder_of({CALLS: [call(2, year=2024)]})
    assert collect_sorted_tuples(
        berth_hours_model(spark, no_history_dir), "predicted_berth_hours"
    ) == [(1.0,)]
    constant_label_dir = folder_of({CALLS: [call(1), call(2, year=2024)]})
    assert collect_sorted_tuples(
        delay_risk_model(spark, constant_label_dir), "delay_probability"
    ) == [(0.0,)]
    assert collect_sorted_tuples(
        berth_hours_model(spark, constant_label_dir), "round(predicted_berth_hours, 3)"
    ) == [(10.0,)]


def test_forecast_extrapolates_growth_and_ignores_holdout_year(spark, folder_of):
    teu_by_port_year = {
        (1, 2022): 100,
        (1, 2023): 110,
        (1, 2024): 9000,
        (3, 2024): 9000,
    }
    monthly_teu = [
        (port_key, year, month, teu)
        for (port_key, year), teu in teu_by_port_year.items()
        for month in range(1, 13)
    ]
    movements = [
        movement(
            i, port_key=port_key, date_key=year * 10000 + month * 100 + 1, teu_count=teu
        )
        for i, (port_key, year, month, teu) in enumerate(
            [*monthly_teu, (2, 2023, 12, 50)]
        )
    ]
    forecast_df = monthly_teu_forecast(
        spark,
        folder_of(
            {PORTS: [make_port(1), make_port(2), make_port(3)], MOVEMENTS: movements}
        ),
    )
    expected = [(1, 121.0)] * 12 + [(2, 55.0)] * 12 + [(3, 0.0)] * 12
    assert (
        collect_sorted_tuples(forecast_df, "port_key", "round(forecast_teu, 6)")
        == expected
    )
