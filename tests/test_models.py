"""Test trained models against dense single-machine fits. Compare losses, since weights may vary."""

import logging
import math
import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, explode, format_string, lit, when

from offblock import partitions, workspace
from offblock.models import clustering, features, studies
from offblock.models.features import YEARLESS_FEATURES, FeatureSpace, labeled_examples
from offblock.models.grouped import GroupedModels
from offblock.models.linear import LinearModel
from offblock.models.training import (
    TrainingSet,
    train_delay_model,
    train_forest,
    train_minutes_model,
)
from offblock.plans import features as feature_jobs
from offblock.plans import scoring, training
from offblock.plans.inputs import read_archived_flights, read_raw_flights
from offblock.sources.tables import create_literal_df, read_table
from tests import brute_force
from tests.compare import assert_rows, collect_spark_rows
from tests.samples import DEFAULT_FLIGHT, flights
from tests.work import stages_run

BOTH_INPUTS = pytest.mark.parametrize(
    "data_dir", ["medium_data", "odd_data"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def split_flights(spark, data_dir, origin="JFK"):
    """Read archived flights with DuckDB and join the library's train/test split assignments."""
    split = studies.split_examples(read_archived_flights(spark, data_dir))
    assignments = split.select("flight_id", "split_name").toPandas()
    return brute_force.read(data_dir, origin=origin).merge(assignments)


def is_about_seventy_percent(train_count, total_count):
    return abs(train_count - 0.7 * total_count) <= 2 * math.sqrt(total_count)


@BOTH_INPUTS
def test_split_ratio_holds_in_every_group(spark, data_dir):
    split = feature_jobs.train_test_split(spark, data_dir).toPandas()
    rows = brute_force.read(data_dir, origin="JFK").merge(
        split, how="outer", validate="1:1"
    )
    assert set(rows.split_name) == {"train", "test"}
    assert (rows.dep_delayed == rows.label).all()
    for column in ("origin", "label", "flight_month"):
        for _, group in rows.groupby(column):
            assert is_about_seventy_percent(
                (group.split_name == "train").sum(), len(group)
            )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500, numPartitions=1)
    expected = collect_spark_rows(features.train_test_split(df, "id"))
    assert_rows(features.train_test_split(df.repartition(7), "id"), expected)
    assert collect_spark_rows(features.train_test_split(df, "id", seed=1)) != expected


def test_vectors_arrays_and_weights_share_feature_indices(spark, odd_data):
    examples = labeled_examples(read_archived_flights(spark, odd_data))
    space = FeatureSpace.fit(examples, categories=("dest", "origin"))
    model = LinearModel.given(space, range(1, space.size + 1))
    dense = space.assemble(examples).select(
        "flight_id", vector_to_array("features").alias("dense")
    )
    sparse = model.with_margin(space.with_sparse_arrays(examples))
    for row in sparse.join(dense, "flight_id").collect():
        assert row.feature_slots == np.flatnonzero(row.dense).tolist()
        assert row.feature_values == [value for value in row.dense if value]
        assert row.margin == np.dot(row.dense, model.weights)


@pytest.mark.parametrize("max_broadcast_bytes", [workspace.MAX_BROADCAST_BYTES, 0])
def test_high_cardinality_categories_are_indexed_and_scored(
    spark, setting, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    codes = spark.range(200_002).selectExpr("least(id, 200000) AS number")
    default_columns = {name: lit(value) for name, value in DEFAULT_FLIGHT.items()}
    examples = labeled_examples(
        codes.withColumns(default_columns | {"dest": format_string("%06d", "number")})
    )
    model = LinearModel.given(FeatureSpace.fit(examples))
    assert model.space.size == 6 + 200_001
    # The last code is the most frequent (two flights), so it is indexed first.
    margin = 9 / 4 + 425 / 1024 - 5 - (col("number") + 1) % 200_001 / 16
    assert model.predict(examples).where(col("margin") == margin).count() == 200_002


def test_forest_uses_destination_when_cardinality_exceeds_training_rows(spark):
    predictive = [{"dest": "LATE", "dep_delay": 60}, {"dest": "SOON"}] * 20
    rare = [{"dest": f"R{n}", "dep_delay": n % 2 * 60} for n in range(40)]
    examples = labeled_examples(flights(spark, *predictive, *rare)).withColumn(
        "split_name", when(col("flight_id") <= 60, "train").otherwise("test")
    )
    training_set = TrainingSet.of(examples)
    assert training_set.for_fitting().count() < training_set.space.num_codes["dest"]
    scored = train_forest(training_set).predict(examples.where("flight_id <= 2"))
    assert_rows(scored.select("dest", "prediction"), [("LATE", 1), ("SOON", 0)])


def test_custom_weights_are_used_and_must_match_feature_count(spark, small_data):
    num_features = 6 + feature_jobs.destination_index(spark, small_data).count()
    scored = scoring.fixed_model_outcomes(spark, small_data, weights=[0] * num_features)
    assert_rows(scored.select("probability", "prediction").distinct(), [(0.5, 0)])
    with pytest.raises(ValueError, match=f"each of {num_features} features"):
        scoring.fixed_model_outcomes(spark, small_data, weights=[1.0])


@pytest.mark.parametrize(
    ("delays", "message"),
    [([], "is empty"), ([0, 15], "one label"), ([16, 99], "one label")],
)
def test_rejects_empty_or_single_class_training_set(spark, delays, message):
    examples = labeled_examples(
        flights(spark, *({"dep_delay": delay} for delay in delays))
    )
    with pytest.raises(ValueError, match=message):
        train_delay_model(TrainingSet.of(examples))


@pytest.mark.parametrize("dests", ["A" * 8, "ABCDEFGH"])
@pytest.mark.parametrize(
    ("study", "num_rows"),
    [
        (studies.compare_classifiers, 3),
        (studies.cross_validate, 5),
        (studies.network_report, 1),
        (studies.per_origin_report, 1),
    ],
)
def test_studies_handle_tiny_datasets(spark, study, num_rows, dests):
    df = flights(
        spark, *({"dest": d, "dep_delay": i % 2 * 30} for i, d in enumerate(dests))
    )
    assert_rows(study(df).select("num_flights"), [(8,)] * num_rows)


def test_constant_features_and_single_destination_predict_base_rate(spark):
    examples = labeled_examples(
        flights(spark, *({"dep_delay": d} for d in (0, 0, 10, 50)))
    )
    train = TrainingSet.of(examples)
    assert train.examples.count() == 2
    assert train_delay_model(train).predict(
        examples
    ).first().probability == pytest.approx(0.25)
    assert train_minutes_model(train).with_margin(
        examples
    ).first().margin == pytest.approx(15)


@BOTH_INPUTS
def test_published_weights_minimize_log_loss(spark, data_dir):
    rows = brute_force.read(data_dir, origin="JFK")
    weights = (
        training.delay_model_weights(spark, data_dir).toPandas().sort_values("slot")
    )
    index = (
        feature_jobs.destination_index(spark, data_dir).orderBy("dest_index").collect()
    )
    feature_names = [*features.NUMERIC_FEATURES, *(f"dest={row.dest}" for row in index)]
    assert weights.feature_name.tolist() == feature_names
    margins = (
        brute_force.build_design_matrix(rows)[feature_names] @ weights.weight.to_numpy()
    )
    loss = brute_force.log_loss(margins, rows.label)
    assert weights.log_loss.to_numpy() == pytest.approx(loss)
    assert loss == pytest.approx(brute_force.min_log_loss(rows), abs=0.002)


@BOTH_INPUTS
def test_holdout_predictions_minimize_training_loss(spark, data_dir):
    scored = training.holdout_predictions(spark, data_dir).toPandas()
    rows = split_flights(spark, data_dir).merge(scored, how="outer", validate="1:1")
    assert len(rows) == len(scored)
    assert (rows.prediction == (rows.probability > 0.5)).all()
    train = rows[rows.split_name == "train"]
    loss = brute_force.log_loss_from_probabilities(train.probability, train.label)
    assert loss == pytest.approx(brute_force.min_log_loss(train), abs=0.002)


@BOTH_INPUTS
def test_calibration_bins_holdout_predictions(spark, data_dir):
    test = (
        training.holdout_predictions(spark, data_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    expected = test.groupby((test.probability * 4 // 1).clip(upper=3) / 4).agg(
        flights=("label", "size"),
        promised=("probability", "mean"),
        observed=("label", "mean"),
    )
    bins = sorted(training.delay_model_calibration(spark, data_dir, bins=4).collect())
    assert np.array(bins) == pytest.approx(expected.reset_index().to_numpy(), abs=1e-4)


def test_holdout_labels_do_not_leak_into_training(spark, small_data):
    examples = studies.split_examples(read_archived_flights(spark, small_data, "JFK"))
    label = col("label")
    flipped = when(col("split_name") == "test", 1 - label).otherwise(label)
    first, second = (
        train_delay_model(TrainingSet.of(df))
        .predict(examples)
        .orderBy("flight_id")
        .toPandas()
        for df in (examples, examples.withColumn("label", flipped))
    )
    assert first.probability.to_numpy() == pytest.approx(
        second.probability.to_numpy(), abs=1e-6
    )


@BOTH_INPUTS
def test_model_trained_on_raw_files_reports_holdout_metrics(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "offblock"):
        (report,) = training.train_and_evaluate_delay_model(spark, data_dir).collect()
    assert re.search(rf"JFK: {100 * report.accuracy:.2f}%", caplog.text)

    split = studies.split_examples(read_raw_flights(spark, data_dir), "line_id")
    rows = brute_force.read(data_dir, "ingest_flight_files", "JFK").merge(
        split.select("line_id", "split_name").toPandas()
    )
    train = rows[rows.split_name == "train"]
    test = rows[rows.split_name == "test"]
    assert report[:4] == ("JFK", len(rows), rows.label.sum(), 6 + rows.dest.nunique())
    assert (report.train_rows, report.test_rows) == (len(train), len(test))
    assert report.tp + report.fn == test.label.sum()
    assert report.tn + report.fp == len(test) - test.label.sum()
    assert report.accuracy == (report.tp + report.tn) / len(test)
    assert report.train_log_loss == pytest.approx(
        brute_force.min_log_loss(train), abs=0.005
    )


@BOTH_INPUTS
def test_what_if_predictions_match_model_trained_on_raw_files(spark, data_dir):
    scored = training.what_if_predictions(spark, data_dir).toPandas()
    raw_flights = brute_force.read(data_dir, "ingest_flight_files", "JFK")
    distances = raw_flights.groupby("dest").distance.mean().astype(int).reset_index()
    scenarios = read_table(spark, data_dir, "scenarios").dropna().toPandas()
    expected = scenarios[scenarios.origin == "JFK"].merge(distances)
    assert len(expected.merge(scored)) == len(expected) == len(scored)

    examples = studies.split_examples(
        read_raw_flights(spark, data_dir, "JFK"), "line_id"
    )
    study = studies.AirportStudy.train("JFK", examples)
    vectors = brute_force.build_design_matrix(
        scored.assign(flight_year=2007, day_of_month=2)
    )
    feature_names = [
        row.feature_name for row in sorted(study.model.table(spark).collect())
    ]
    margins = vectors.reindex(columns=feature_names, fill_value=0) @ study.model.weights
    assert scored.probability.to_numpy() == pytest.approx(
        brute_force.sigmoid(margins), abs=1e-6
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert set(scored.model_accuracy) == {study.evaluate().first().accuracy}


@BOTH_INPUTS
def test_loaded_model_matches_original_predictions(spark, data_dir):
    scored = training.saved_model_scoring(spark, data_dir).toPandas()
    raw_flights = brute_force.read(data_dir, "ingest_flight_files", "JFK")
    assert sorted(scored.line_id) == sorted(raw_flights.line_id)
    is_known = scored.dest.isin(brute_force.read(data_dir, origin="JFK").dest)
    assert (scored.known_dest == is_known).all() and not is_known.all()
    assert scored[is_known].probability.equals(scored[is_known].probability_before_save)
    assert scored[is_known].probability.between(0, 1).all()
    assert scored[~is_known].iloc[:, -3:].isna().all(axis=None)


def test_save_and_load_preserve_categories_and_weights(spark, tmp_path):
    examples = labeled_examples(
        flights(spark, *({"dest": code} for code in ("", "CLE ", "a=b")))
    )
    space = FeatureSpace.fit(examples, ("origin", "dest"), ("dep_hour",))
    model = LinearModel(space, (0.1, -1e-300, 0.0, 3.0, 1 / 3))
    model.save(spark, str(tmp_path / "model"))
    loaded = LinearModel.load(spark, str(tmp_path / "model"))
    names = ["dep_hour", "origin=JFK", "dest=", "dest=CLE ", "dest=a=b"]
    assert sorted(loaded.table(spark).collect()) == list(
        zip(range(5), names, model.weights)
    )
    assert sorted(loaded.predict(examples).collect()) == sorted(
        model.predict(examples).collect()
    )


@BOTH_INPUTS
def test_minutes_regression_minimizes_squared_error(spark, data_dir):
    scored = training.delay_minutes_regression(spark, data_dir).toPandas()
    rows = split_flights(spark, data_dir).merge(scored, how="outer")
    assert len(rows) == len(scored) and np.isfinite(rows.predicted_delay).all()
    train = rows[rows.split_name == "train"]
    x = brute_force.build_design_matrix(train)
    x /= x.abs().max()
    min_mse = np.mean(
        (x @ np.linalg.lstsq(x, train.dep_delay)[0] - train.dep_delay) ** 2
    )
    assert np.mean((train.predicted_delay - train.dep_delay) ** 2) == pytest.approx(
        min_mse, rel=1e-3
    )


@pytest.mark.parametrize("data_dir", ["small_data", "odd_data"], indirect=True)
def test_network_model_reports_metrics_per_origin(spark, data_dir):
    rows = split_flights(spark, data_dir, origin=None)
    report = (
        training.network_delay_model(spark, data_dir).toPandas().set_index("origin")
    )
    assert len(report) == rows.origin.nunique()
    for origin, group in rows.groupby("origin"):
        row = report.loc[origin]
        test = group[group.split_name == "test"]
        assert (row.num_flights, row.num_delayed) == (len(group), group.label.sum())
        assert (row.test_rows, row.tp + row.fn) == (len(test), test.label.sum())
        assert row.accuracy == (row.tp + row.tn) / max(len(test), 1)
    min_loss = brute_force.min_log_loss(
        rows[rows.split_name == "train"], ("dest", "origin")
    )
    assert report.train_log_loss.to_numpy() == pytest.approx(min_loss, abs=0.005)


@BOTH_INPUTS
def test_per_origin_models_minimize_training_loss(spark, data_dir):
    rows = split_flights(spark, data_dir, origin=None)
    report = {
        r.origin: r for r in training.per_origin_delay_models(spark, data_dir).collect()
    }
    assert len(report) == rows.origin.nunique()
    for origin, group in rows.groupby("origin"):
        row = report[origin]
        train = group[group.split_name == "train"]
        assert row[1:4] == (len(group), group.label.sum(), 6 + group.dest.nunique())
        assert (row.train_rows, row.test_rows) == (len(train), len(group) - len(train))
        assert row.trained == (train.label.nunique() == 2)
        if row.trained:
            assert row.train_log_loss <= brute_force.min_log_loss(train) + 0.5 / len(
                train
            )
            assert row.accuracy == row.num_correct / max(row.test_rows, 1)
        else:
            assert row[-3:] == (None, None, None)


@pytest.mark.parametrize("limit", [0, 300, 10_000])
def test_single_task_and_distributed_grouped_fits_are_optimal(spark, small_data, limit):
    rows = brute_force.read(small_data)
    origins = rows.origin.value_counts().index[[0, 1, 8]].tolist()
    examples = (
        labeled_examples(read_archived_flights(spark, small_data))
        .where(col("origin").isin(origins))
        .withColumn("reg_param", explode(lit([0.01, 1.0])))
    )
    keys = ["origin", "reg_param"]
    models = GroupedModels.fit(examples, keys, max_examples_per_task=limit)
    scored_groups = models.predict(examples).toPandas().groupby(keys)
    assert scored_groups.ngroups == 6
    for (_, reg_param), group in scored_groups:
        x = brute_force.build_design_matrix(group)
        expected = brute_force.sigmoid(
            x @ brute_force.fit_logistic_weights(x, group.label, reg_param)
        )
        assert group.probability.to_numpy() == pytest.approx(
            expected.to_numpy(), abs=0.02
        )
        assert np.abs(group.probability - expected).mean() < 0.003


@pytest.mark.parametrize("max_iterations", [2, 100])
def test_single_task_and_distributed_fits_match_at_same_iteration(
    spark, odd_data, max_iterations
):
    examples = labeled_examples(read_archived_flights(spark, odd_data))
    single_task, distributed = (
        GroupedModels.fit(
            examples, ["origin"], YEARLESS_FEATURES, max_iterations, limit
        )
        .predict(examples)
        .orderBy("flight_id")
        .toPandas()
        .probability.to_numpy()
        for limit in (10_000, 0)
    )
    assert distributed == pytest.approx(single_task, abs=1e-4)


@BOTH_INPUTS
def test_cross_validation_matches_fifteen_separate_fits(spark, data_dir):
    folds = features.assign_folds(
        read_archived_flights(spark, data_dir), "flight_id", 3
    )
    rows = brute_force.read(data_dir, origin="JFK").merge(
        folds["flight_id", "fold"].toPandas()
    )
    x = brute_force.build_design_matrix(rows)

    def evaluate_fold(is_train, reg_param):
        weights = brute_force.fit_logistic_weights(
            x[is_train], rows.label[is_train], reg_param
        )
        dest_counts = x[is_train].to_numpy()[:, 6:].sum(axis=0)
        weights[6:][dest_counts == 0] = np.average(weights[6:], weights=dest_counts)
        margins = x @ weights
        losses = [
            brute_force.log_loss(margins[s], rows.label[s])
            for s in (is_train, ~is_train)
        ]
        return *losses, ((margins > 0) == rows.label)[~is_train].mean()

    report = sorted(training.regularization_search(spark, data_dir).collect())
    assert [row.reg_param for row in report] == [0, 0.001, 0.01, 0.1, 1]
    for row in report:
        fold_metrics = [
            evaluate_fold(rows.fold != fold, row.reg_param) for fold in range(3)
        ]
        train_loss, validation_loss, accuracy = np.mean(fold_metrics, axis=0)
        assert row.num_flights == len(rows)
        assert row.train_log_loss == pytest.approx(train_loss, abs=0.002)
        assert row.train_log_loss < row.validation_log_loss
        assert row.validation_accuracy == pytest.approx(accuracy, abs=0.005)
        # Without regularization, the weight of a single-class destination is unbounded.
        if row.reg_param:
            assert row.validation_log_loss == pytest.approx(validation_loss, abs=0.002)
    best = min(report, key=lambda row: row.validation_log_loss)
    assert [row for row in report if row.is_best] == [best]


@BOTH_INPUTS
def test_published_weights_use_same_regularization_as_grid_search(spark, data_dir):
    rows = brute_force.read(data_dir, origin="JFK")
    x = brute_force.build_design_matrix(rows)
    weights = training.delay_model_weights(spark, data_dir, reg_param=0.1).toPandas()
    actual = brute_force.sigmoid(x[weights.feature_name] @ weights.weight.to_numpy())
    expected = brute_force.sigmoid(
        x @ brute_force.fit_logistic_weights(x, rows.label, 0.1)
    )
    assert actual.to_numpy() == pytest.approx(expected.to_numpy(), abs=0.002)


def test_per_origin_report_counts_correct_holdout_predictions(spark, medium_data):
    rows = split_flights(spark, medium_data, origin=None)
    rows = rows[rows.groupby(["origin", "dest"]).label.transform("size") >= 100]
    is_busy_route = col("flight_id").isin(spark.createDataFrame(rows[["flight_id"]]))
    report = studies.per_origin_report(
        read_archived_flights(spark, medium_data).where(is_busy_route)
    ).collect()
    assert len(report) > 1
    for row in report:
        group = rows[rows.origin == row.origin]
        x = brute_force.build_design_matrix(group)
        is_train = group.split_name == "train"
        margins = x[~is_train] @ brute_force.fit_logistic_weights(
            x[is_train], group.label[is_train]
        )
        tp, tn, _, _ = brute_force.confusion_counts(group.label[~is_train], margins > 0)
        assert abs(row.num_correct - (tp + tn)) <= (margins.abs() < 0.01).sum()


@BOTH_INPUTS
def test_backtest_trains_on_first_year_and_scores_next_year(spark, data_dir):
    rows = brute_force.read(data_dir, origin="JFK")
    x = brute_force.build_design_matrix(rows, numeric=YEARLESS_FEATURES)
    is_train = rows.flight_year == 2007
    rows["p"] = brute_force.sigmoid(
        x @ brute_force.fit_logistic_weights(x[is_train], rows.label[is_train])
    )
    months = rows[rows.flight_year == 2008].groupby("flight_month")
    report = training.next_year_backtest(spark, data_dir).collect()
    assert len(report) == months.ngroups
    for row in report:
        month = months.get_group(row.flight_month)
        scored = month[month.dest.isin(rows.dest[is_train])]
        assert row[1:4] == (len(month) - len(scored), len(scored), scored.label.sum())
        assert (row.tp + row.fn, row.tn + row.fp) == (row[3], row[2] - row[3])
        if len(scored) >= 100:
            assert row.avg_probability == pytest.approx(scored.p.mean(), abs=0.01)


def test_both_classifiers_beat_baseline_on_holdout(spark, medium_data):
    report = {
        r[0]: r
        for r in training.delay_classifier_comparison(spark, medium_data).collect()
    }
    scored = training.holdout_predictions(spark, medium_data).toPandas()
    test = scored[scored.split_name == "test"]
    for row in report.values():
        assert (row.num_flights, row.test_rows) == (len(scored), len(test))
        assert (row.tp + row.fn, sum(row[3:7])) == (test.label.sum(), len(test))
    assert report["base_rate"].auc == 0.5
    assert report["logistic"][3:7] == brute_force.confusion_counts(
        test.label, test.prediction
    )
    assert report["logistic"].auc == pytest.approx(
        brute_force.auc(test.label, test.probability)
    )
    for name in ("logistic", "trees"):
        assert report[name].auc > 0.6
        assert report[name].accuracy > report["base_rate"].accuracy


@BOTH_INPUTS
def test_airports_are_assigned_to_nearest_centroid(spark, data_dir):
    clusters = (
        training.airport_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("origin")
    )
    rows = brute_force.read(data_dir)
    period = np.searchsorted([1200, 1800], rows.crs_dep_time, side="right")
    rates = rows.groupby(["origin", period]).label.mean().unstack()
    rates = (
        rates.T.fillna(rows.groupby("origin").label.mean())
        .T.loc[clusters.index]
        .to_numpy()
    )
    assert len(clusters) == rows.origin.nunique()
    assert clusters[list(clustering.SHARE_COLUMNS)].to_numpy() == pytest.approx(rates)

    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [rates[clusters.cluster_id == i].mean(axis=0) for i in range(4)]
    )
    distances = np.linalg.norm(rates[:, None] - centroids, axis=2)
    assert clusters.center_distance.to_numpy() == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("levels", [[], [0.5], [0.0, 1.0], [0.0, 1e-4, 2e-4, 1.0]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, levels):
    schema = ", ".join(f"{name} double" for name in clustering.SHARE_COLUMNS)
    profiles = create_literal_df(
        spark, [(level, 0.0, 0.0) for level in levels * 3], schema
    )
    clustered = clustering.cluster_profiles(profiles).select(
        "cluster_id", "center_distance"
    )
    assert_rows(clustered, [(cluster_id, 0.0) for cluster_id in range(len(levels))] * 3)


def test_example_aggregation_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 50)
    df = flights(
        spark, *({"distance": i // 2, "dep_delay": i % 2} for i in range(1000))
    )
    with stages_run(spark) as stages:
        agg_df = TrainingSet.of(
            labeled_examples(df.coalesce(1)), ("dest", "origin")
        ).examples
    assert max(stage.num_tasks for stage in stages) >= 20
    assert_rows(
        agg_df.select("distance", "copies", "dep_delay"),
        [(i, 2, 0.5) for i in range(500)],
    )
