"""Tests for ML models: held-out accuracy, data leakage and reproducibility."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, when

from tests.building import (
    at_hour,
    make_equator_gates,
    report,
    make_df,
    telemetry,
    values,
)
from tests.comparing import assert_same_rows, run_named_statement
from tidegate import schemas
from tidegate.models import forecast, vessels
from tidegate.models.coverage_correction import estimate_corrected_flow
from tidegate.operators import trends
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.energy import with_energy
from tidegate.operators.gates import with_gate_distance
from tidegate.operators.tracks import sessionize_passages
from tidegate.plans import learned
from tidegate.plans.inputs import Inputs

VESSEL_MODELS = {
    "predicted_dwt": (
        vessels.capacity_examples,
        vessels.train_capacity,
        vessels.predict_capacity,
    ),
    "predicted_class": (
        vessels.class_examples,
        vessels.train_class,
        vessels.predict_class,
    ),
    "laden_probability": (
        vessels.laden_examples,
        vessels.train_laden,
        vessels.predict_laden,
    ),
}


def join_register(predictions, tables_dir: str) -> pd.DataFrame:
    return predictions.toPandas().merge(
        pd.read_parquet(f"{tables_dir}/vessel_register.parquet"), how="left"
    )


def test_capacity_model_error_on_held_out_vessels(spark, large_tables):
    predictions = join_register(
        learned.capacity_from_dimensions(spark, large_tables), large_tables
    )
    held_out = predictions[predictions.split == "test"]
    assert (predictions.predicted_dwt > 0).all() and (held_out.mmsi % 5 == 0).all()
    assert (held_out.predicted_dwt / held_out.capacity_dwt - 1).abs().median() <= 0.12


def test_class_model_accuracy_on_held_out_vessels(spark, large_tables):
    held_out = join_register(
        learned.vessel_class_model(spark, large_tables), large_tables
    ).query("split == 'test'")
    assert (held_out.predicted_class == held_out.vessel_class).mean() >= 0.85


def test_laden_model_accuracy_on_held_out_draughts(spark, large_tables):
    held_out = join_register(
        learned.laden_state_model(spark, large_tables), large_tables
    ).query("split == 'test'")
    is_laden = held_out.draught_m >= 0.75 * held_out.design_draught_m
    assert ((held_out.laden_probability >= 0.5) == is_laden).mean() >= 0.92


@pytest.mark.parametrize("prediction", VESSEL_MODELS)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, odd_tables, prediction
):
    build_examples, train, predict = VESSEL_MODELS[prediction]
    inputs = Inputs(spark, odd_tables)
    examples = build_examples(inputs.vessel_metadata, inputs.vessel_register)
    masked_examples = build_examples(
        inputs.vessel_metadata.repartition(5),
        inputs.vessel_register.where("mmsi % 5 != 0"),
    )
    predicted = predict(examples, train(examples))
    assert None not in values(predicted, prediction)
    assert_same_rows(predict(examples, train(masked_examples)), predicted)


@pytest.mark.parametrize(
    ("prediction", "only_label"), list(zip(VESSEL_MODELS, (5000.0, "ferry", 1.0)))
)
def test_models_handle_single_row_and_empty_training_sets(
    spark, prediction, only_label
):
    build_examples, train, predict = VESSEL_MODELS[prediction]
    vessel_specs = [(1, 60, 100, 20), (2, None, 2**31 - 1, 1), (3, 9999, 1, 2**31 - 1)]
    metadata = make_df(
        spark,
        schemas.VESSEL_METADATA,
        [(mmsi, at_hour(0), "x", *spec, 5.0) for mmsi, *spec in vessel_specs],
    )
    register = make_df(spark, schemas.VESSEL_REGISTER, [(1, "ferry", 5000, 5.0)])
    for labels, expected in ((register, only_label), (register.limit(0), None)):
        examples = build_examples(metadata, labels)
        assert values(predict(examples, train(examples)), prediction) == [expected] * 3


def test_saved_capacity_model_scores_new_vessels(spark, sample_tables, tmp_path):
    inputs = Inputs(spark, sample_tables)
    model = vessels.train_capacity(
        vessels.capacity_examples(inputs.vessel_metadata, inputs.vessel_register)
    )
    model.save(f"{tmp_path}/model")
    mixed_units_df = make_df(
        spark,
        "ship_type int, length_m int, beam_m int",
        [(80, 274, 49), (80, 899, 161)],
    )
    scored = vessels.predict_capacity(
        mixed_units_df, LinearRegressionModel.load(f"{tmp_path}/model")
    )
    assert_same_rows(scored, vessels.predict_capacity(mixed_units_df, model))
    assert values(scored, "predicted_dwt") == pytest.approx([160_000] * 2, rel=0.2)


def test_forecast_outperforms_mean_and_seasonal_naive_baselines(spark, large_tables):
    counts = (
        run_named_statement(large_tables, "daily_crossings")
        .to_pandas()
        .set_index(["gate", "event_date"])
        .unstack()
        .to_numpy()
    )
    result = (
        learned.flow_forecast(spark, large_tables)
        .toPandas()
        .set_index(["gate", "event_date"])
        .unstack()
    )
    assert (result.observed_crossings.to_numpy() == counts[:, -7:]).all()
    forecasts = (
        result.predicted_crossings.to_numpy(),
        counts[:, :-7].mean(axis=1, keepdims=True),
        counts[:, -14:-7],
    )
    model_error, *baseline_errors = (
        np.abs(predicted - counts[:, -7:]).sum() for predicted in forecasts
    )
    assert model_error <= 0.9 * min(baseline_errors)


def test_held_out_week_does_not_leak_into_forecast(spark, odd_tables):
    series = Inputs(spark, odd_tables).daily_crossings()
    predicted = forecast.backtest(series).drop("observed_crossings")
    is_held_out = col("event_date").isin(values(predicted, "event_date"))
    perturbed = series.withColumn(
        "observed_crossings",
        when(is_held_out, 999).otherwise(col("observed_crossings")),
    )
    assert_same_rows(forecast.backtest(perturbed).drop("observed_crossings"), predicted)


def test_lanes_minimize_within_cluster_variance_per_gate(spark, tables):
    query = (
        "SELECT * FROM interpolated_crossings WHERE within_gate ORDER BY gate_fraction"
    )
    crossings_by_gate = defaultdict(list)
    for row in run_named_statement(tables, "interpolated_crossings", query).to_pylist():
        crossings_by_gate[row["gate"]].append(
            (row["gate_fraction"], row["direction"] == "outbound")
        )

    expected = {}
    for gate, rows in crossings_by_gate.items():
        rows = np.array(rows)
        splits = [
            np.split(rows, [split_index])
            for split_index in np.flatnonzero(np.diff(rows[:, 0])) + 1
        ]
        if len(rows) >= 10 and splits:
            best_split = min(
                splits,
                key=lambda lanes: sum(len(lane) * lane[:, 0].var() for lane in lanes),
            )
            for lane_number, lane in enumerate(best_split, start=1):
                expected[gate, lane_number] = (
                    lane[:, 0].mean(),
                    len(lane),
                    lane[:, 1].mean(),
                    len(rows),
                )
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in learned.traffic_lane_clusters(spark, tables).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(actual[key] == pytest.approx(lane) for key, lane in expected.items())


def test_coverage_correction_adjusts_for_reception_loss_but_not_real_disruption(spark):
    outage_day = 3
    dropout_day = 6
    disrupted_day = 9
    reports = []
    for mmsi in range(12 * 48):
        day, start_hour = mmsi // 48, mmsi / 2
        latitudes = [-0.2, -0.1, -0.2] if day == disrupted_day else [-0.2, -0.1, 0.1]
        if day == dropout_day and mmsi % 4 == 0:
            latitudes.pop()
        if day != outage_day or start_hour % 24 < 8:
            reports += [
                report(start_hour + step / 6, lat, mmsi=mmsi)
                for step, lat in enumerate(latitudes)
            ]
    reports_df = telemetry(spark, reports)
    gates = make_equator_gates(spark)
    series = trends.daily_crossings(
        detect_crossing_events(reports_df, gates),
        trends.build_gate_calendar(reports_df, gates),
    )
    daily_flow = (
        estimate_corrected_flow(
            series,
            reports_df,
            sessionize_passages(with_gate_distance(reports_df, gates)),
        )
        .orderBy("event_date")
        .collect()
    )

    for day_index, observed in ((outage_day, 16), (dropout_day, 36)):
        assert daily_flow[day_index].observed_crossings == observed
        assert daily_flow[day_index].estimated_crossings == pytest.approx(48, abs=1)
        assert (
            observed
            < daily_flow[day_index].low_crossings
            <= 48
            <= daily_flow[day_index].high_crossings
        )
    assert tuple(daily_flow[disrupted_day][-3:]) == (0, 0, 0)
    assert tuple(daily_flow[0][-3:]) == (48, 48, 48)


def test_corrected_flow_has_valid_bounds_for_every_day(spark, tables):
    daily_flow = learned.coverage_corrected_flow(spark, tables)
    bounds_check = "observed_crossings <= low_crossings AND estimated_crossings BETWEEN low_crossings AND high_crossings"
    valid_df = daily_flow.where(bounds_check).where("outage_share BETWEEN 0 AND 1")
    assert_same_rows(
        valid_df.select("gate", "event_date", "observed_crossings"),
        run_named_statement(tables, "daily_crossings"),
    )


def test_imputed_register_recovers_total_energy_of_held_out_vessels(
    spark, large_tables
):
    inputs = Inputs(spark, large_tables)
    held_out = inputs.vessel_register.where("mmsi % 5 = 0").dropna()
    imputed = vessels.impute_register(
        inputs.vessel_metadata, inputs.vessel_register.subtract(held_out)
    )
    joined = (
        with_energy(imputed)
        .toPandas()
        .merge(with_energy(held_out).toPandas(), on="mmsi")
    )
    assert joined.energy_gj_x.sum() == pytest.approx(joined.energy_gj_y.sum(), rel=0.05)
