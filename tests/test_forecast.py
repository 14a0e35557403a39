"""Tests for the pre-departure forecast's point-in-time features and model fit, using synthetic flights."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from offblock.models.forecast import FEATURES, forecast_delays, known_before_departure
from offblock.plans.inputs import read_archived_flights
from offblock.plans.sql import load_sql
from offblock.plans.training import pre_departure_delay_forecast
from tests import samples
from tests.compare import assert_matches_sql, assert_rows
from tests.work import stages_run


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_point_in_time_features_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features_df = known_before_departure(read_archived_flights(spark, data_dir))
    assert_matches_sql(features_df, load_sql("known_before_departure"), data_dir)


def test_lookback_window_includes_start_and_excludes_cutoff_and_target_flight(spark):
    def make_flight(hhmm, dep_delay, day=29, **overrides):
        return {
            "day_of_month": day,
            "crs_dep_time": hhmm,
            "dep_delay": dep_delay,
            **overrides,
        }

    target = make_flight(1200, -100)
    origin_history = [make_flight(740, 20), make_flight(1059, 0, dest="HNL")]
    route_history = [make_flight(759, 0), make_flight(1100, 0, day=1)]
    excluded = [
        make_flight(1000, 60),
        make_flight(1059, 0, day=1),
        make_flight(900, 0, origin="HNL"),
        make_flight(900, 2**63 - 1),
    ]
    features_df = known_before_departure(
        samples.flights(spark, target, *origin_history, *route_history, *excluded)
    )
    assert_rows(
        features_df.where("flight_id = 1"), [(1, 2007, 0, 12, 2, 0.5, 3, 1 / 3)]
    )


def test_model_minimizes_log_loss_on_training_year(spark, small_data):
    forecast = pre_departure_delay_forecast(spark, small_data)
    years = read_archived_flights(spark, small_data).select("flight_id", "flight_year")
    rows = forecast.join(years, "flight_id").toPandas()
    train_rows = rows[rows.flight_year == 2007]
    assert len(train_rows) < len(rows) and rows.probability.between(0, 1).all()

    features = np.column_stack([np.ones(len(train_rows)), train_rows[list(FEATURES)]])
    labels = train_rows.label.to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        expected_probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (expected_probs * (1 - expected_probs)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - expected_probs))
    assert train_rows.probability.to_numpy() == pytest.approx(expected_probs, abs=1e-3)


@pytest.mark.parametrize(
    "year, message", [(2006, "is empty"), (2007, "only one label")]
)
def test_rejects_empty_or_single_class_training_year(spark, year, message):
    flights = samples.flights(spark, {}, {"flight_year": 2008, "dep_delay": 99})
    with pytest.raises(ValueError, match=message):
        forecast_delays(flights, year)


def test_night_flights_across_months_match_reference_sql_with_bounded_shuffle(
    spark, tmp_path
):
    rng = random.Random(7)

    def generate_flight():
        flight_date = date(1969, 10, 1) + timedelta(rng.randrange(240))
        return samples.DEFAULT_FLIGHT | {
            "flight_year": flight_date.year,
            "flight_month": flight_date.month,
            "day_of_month": flight_date.day,
            "crs_dep_time": rng.choice(
                [0, 59, 100, 101, 359, 400, 1200, 2059, 2100, 2359, 2400]
            ),
            "dep_delay": rng.choice(
                [0, 0, 0, 1, 16, 60, -61, -241, 1440, -1440, 20160, -40380]
            ),
            "dest": rng.choice(["CLE", "HNL"]),
        }

    data_dir = samples.write_tables(
        tmp_path, flights=[generate_flight() for _ in range(3000)]
    )
    with stages_run(spark) as stages:
        features_df = known_before_departure(read_archived_flights(spark, data_dir))
    assert_matches_sql(features_df, load_sql("known_before_departure"), data_dir)
    assert sum(stage.rows_shuffled for stage in stages) < 2.5 * 3000
