"""Test model fitting and validation against reference solvers run on unaggregated rows."""

import numpy as np
import pytest
from pytest import approx

from groundstop.operators.folds import with_folds
from groundstop.queries import examples, streams, training
from groundstop.queries.matches_sql import (
    BUILD_FULL_DATASET,
    BUILD_MATCHED_DATASET,
    MATCH_ACTIVE_WEATHER,
    MATCH_ARRIVAL_WEATHER,
    MATCH_IN_LOCAL_TIME,
)
from tests import brute, rows
from tests.support import assert_rows_equal, connect_duckdb


def collect_weights(coefficients_df) -> list[float]:
    sorted_rows = sorted(coefficients_df.collect(), key=lambda row: row.slot)
    assert [row.slot for row in sorted_rows] == list(range(15))
    return [row.weight for row in sorted_rows]


def assert_metrics(row, data: brute.Data, w: np.ndarray) -> None:
    expected = brute.metrics(data, w)
    assert_rows_equal([[row[name] for name in expected]], [expected.values()])


def collect_column_sorted_by_id(df, column: str) -> np.ndarray:
    return df.toPandas().sort_values("example_id")[column].to_numpy()


def test_gradient_descent_matches_full_batch_reference(spark, folder):
    data = brute.load(folder)
    assert collect_weights(training.fit_linear_descent(spark, folder)) == approx(
        brute.run_gradient_descent(data)
    )
    assert collect_weights(training.fit_lasso_descent(spark, folder)) == approx(
        brute.run_gradient_descent(data, l1=0.1)
    )
    ridge = training.fit_ridge_descent(spark, folder)
    for penalty in (0.1, 10):
        fitted = ridge.where(f"reg_param = {penalty} AND NOT diverged")
        assert collect_weights(fitted) == approx(
            brute.run_gradient_descent(data, l2=penalty)
        )
    assert brute.run_gradient_descent(data, l2=100) is None
    assert collect_weights(ridge.where("reg_param = 100 AND diverged")) == [None] * 15


def test_converged_models_are_optimal(spark, folder):
    data = brute.load(folder)
    models = {
        row.model_type: row
        for row in training.fit_converged_models(spark, folder).collect()
    }
    linear, lasso, ridge = (
        brute.coefficients(models[name])
        for name in ("LIN_REG", "LASSO_REG", "RIDGE_REG")
    )
    assert data.x @ linear == approx(
        data.x @ brute.solve_least_squares(data.x, data.y), abs=1e-7
    )
    assert (
        brute.compute_lasso_kkt_violation(data, lasso, 0.1, free_intercept=True) < 1e-7
    )
    assert ridge == approx(brute.ridge(data, free_intercept=True))
    penalties = {
        "LIN_REG": 0,
        "LASSO_REG": 0.1 * np.abs(lasso[:14]).sum(),
        "RIDGE_REG": 0.05 * (ridge[:14] ** 2).sum(),
    }
    for name, row in models.items():
        assert row.mse == approx(brute.metrics(data, brute.coefficients(row))["mse"])
        assert row.objective == approx(row.mse / 2 + penalties[name])


def test_holdout_models_are_fitted_on_training_rows_only(spark, folder):
    data = brute.load(folder)
    test_mask = (
        collect_column_sorted_by_id(examples.split_train_test(spark, folder), "subset")
        == "test"
    )
    train = data.where(~test_mask)
    test = data.where(test_mask)
    models = {
        row.model_type: row
        for row in training.train_holdout_models(spark, folder).collect()
    }
    assert {name: row.reg_param for name, row in models.items()} == {
        "LIN_REG": 0,
        "LASSO_REG": 0.1,
        "RIDGE_REG": 0.1,
    }
    assert (
        brute.compute_lasso_kkt_violation(
            train, brute.coefficients(models["LIN_REG"]), 0
        )
        < 1e-7
    )
    assert (
        brute.compute_lasso_kkt_violation(
            train, brute.coefficients(models["LASSO_REG"]), 0.1
        )
        < 1e-7
    )
    assert brute.coefficients(models["RIDGE_REG"]) == approx(brute.ridge(train))
    for row in models.values():
        assert (row.train_rows, row.test_rows) == (len(train.y), len(test.y))
        assert_metrics(row, test, brute.coefficients(row))


def test_cross_validation_trains_on_remaining_folds(spark, folder):
    data = brute.load(folder)
    fold = collect_column_sorted_by_id(
        examples.shuffle_into_folds(spark, folder), "fold"
    )
    fold_results = training.cross_validate_model(spark, folder).collect()
    assert [row.fold for row in fold_results] == [0, 1, 2, 3]
    for row in fold_results:
        train = data.where(fold != row.fold)
        test = data.where(fold == row.fold)
        assert (row.train_rows, row.test_rows) == (len(train.y), len(test.y))
        assert (
            brute.compute_lasso_kkt_violation(train, brute.coefficients(row), 0) < 1e-7
        )
        assert_metrics(row, test, brute.coefficients(row))


def test_out_of_fold_predictions(spark, folder):
    data = brute.load(folder)
    predictions_df = training.out_of_fold_predictions(spark, folder)
    fold = collect_column_sorted_by_id(predictions_df, "fold")
    prediction = collect_column_sorted_by_id(predictions_df, "prediction")
    assert (
        fold
        == collect_column_sorted_by_id(
            examples.shuffle_into_folds(spark, folder), "fold"
        )
    ).all()
    assert (collect_column_sorted_by_id(predictions_df, "label") == data.y).all()
    for k in range(4):
        assert prediction[fold == k] == approx(
            data.x[fold == k] @ brute.ridge(data.where(fold != k))
        )


@pytest.mark.parametrize(
    ("sweep", "fit_ridge"),
    [
        (training.sweep_regularization, brute.ridge),
        (
            training.sweep_by_descent,
            lambda data, penalty: brute.run_gradient_descent(data, l2=penalty),
        ),
    ],
)
def test_sweep_averages_fold_metrics_and_flags_best_model(
    spark, awkward_folder, sweep, fit_ridge
):
    data = brute.load(awkward_folder)
    fold = collect_column_sorted_by_id(
        examples.shuffle_into_folds(spark, awkward_folder), "fold"
    )
    results = sweep(spark, awkward_folder).collect()
    penalties = [float(f"1e{power}") for power in range(-4, 5)]
    param_grid = [("LIN_REG", 0.0)] + [
        (model_type, penalty)
        for model_type in ("LASSO_REG", "RIDGE_REG")
        for penalty in penalties
    ]
    assert sorted(row[:2] for row in results) == sorted(param_grid)
    best = min(
        (row.mse, row.model_type, row.reg_param) for row in results if not row.diverged
    )
    assert [row[:2] for row in results if row.is_best] == [best[1:]]
    for row in (row for row in results if row.model_type == "RIDGE_REG"):
        fold_weights = [
            fit_ridge(data.where(fold != k), row.reg_param) for k in range(4)
        ]
        assert row.diverged == any(w is None for w in fold_weights)
        for metric in ("mae", "mse", "rmse", "r2"):
            fold_scores = (
                brute.metrics(data.where(fold == k), w)[metric]
                for k, w in enumerate(fold_weights)
            )
            assert row[metric] == (
                None if row.diverged else approx(sum(fold_scores) / 4)
            )


def test_backtest_trains_on_earlier_years_only(spark, folder):
    data = brute.load(folder)
    year = data.rows["departure_ts"].dt.year
    results = training.backtest_by_year(spark, folder).collect()
    assert [row.year for row in results] == sorted(set(year))[1:]
    for row in results:
        assert (row.train_rows, row.test_rows) == (
            (year < row.year).sum(),
            (year == row.year).sum(),
        )
        assert_metrics(
            row, data.where(year == row.year), brute.ridge(data.where(year < row.year))
        )


def test_airport_models_use_only_their_own_rows(spark, folder):
    data = brute.load(folder)
    models = training.fit_airport_models(spark, folder).collect()
    assert sorted(row.origin_airport for row in models) == sorted(
        set(data.rows["origin_airport"])
    )
    for row in models:
        airport_data = data.where(data.rows["origin_airport"] == row.origin_airport)
        w = brute.coefficients(row)
        assert w == approx(brute.ridge(airport_data), abs=1e-9)
        assert not w[~airport_data.x.any(axis=0)].any()
        assert (row.examples, row.rmse) == (
            len(airport_data.y),
            approx(brute.metrics(airport_data, w)["rmse"]),
        )


def test_ridge_fit_on_matched_departures_and_streaming_input(spark, folder):
    for query, data in [
        (training.match_and_fit_model, brute.load(folder, BUILD_MATCHED_DATASET)),
        (streams.stream_model_refit, brute.load(folder)),
    ]:
        model = query(spark, folder)
        assert collect_weights(model) == approx(brute.ridge(data))
        assert {row.examples for row in model.collect()} == {len(data.y)}


def test_feature_group_importance(spark, folder):
    data = brute.load(folder)
    dropped_features = {
        "nothing": [],
        "type": range(7),
        "severity": range(7, 13),
        "precipitation": [13],
        "everything": range(14),
    }
    errors = {}
    for group, indices in dropped_features.items():
        x = np.delete(data.x, list(indices), axis=1)
        errors[group] = np.mean(
            (x @ brute.solve_least_squares(x, data.y) - data.y) ** 2
        )
    results = training.feature_group_importance(spark, folder).collect()
    assert {row.left_out: row.mse for row in results} == approx(errors)
    assert [row.mse_ratio for row in results] == approx(
        [error / errors["nothing"] for error in errors.values()]
    )


def test_logistic_probabilities_satisfy_optimality_conditions(spark, folder):
    data = brute.load(folder)
    predictions_df = training.classify_weather_delay(spark, folder)
    delayed = collect_column_sorted_by_id(predictions_df, "delayed")
    probability = collect_column_sorted_by_id(predictions_df, "probability")
    assert (delayed == (data.y > 0)).all()
    assert probability.mean() == approx(delayed.mean(), abs=1e-9)
    weights = data.x[:, :14].T @ (delayed - probability) / len(delayed) / 0.01
    intercepts = np.log(probability / (1 - probability)) - data.x[:, :14] @ weights
    assert np.ptp(intercepts) < 1e-6


@pytest.mark.parametrize("delay", [0.0, 0.1])
def test_constant_labels(spark, tmp_path, delay):
    records = [
        rows.example(n, delay, type=brute.TYPES[n % 3], precip_in=n / 7)
        for n in range(40)
    ]
    folder = rows.write_tables(tmp_path, saved_examples=records)
    assert {
        row.probability
        for row in training.classify_weather_delay(spark, folder).collect()
    } == {float(delay > 0)}
    assert {
        row.r2 for row in training.cross_validate_model(spark, folder).collect()
    } == {None}
    assert {
        row[1:] for row in training.feature_group_importance(spark, folder).collect()
    } == {(0.0, None)}


def test_logistic_fit_handles_precipitation_outliers(spark, tmp_path):
    records = [
        rows.example(n, float(n % 40 == 0), precip_in=5000.0 * (n % 40 == 0) + n % 3)
        for n in range(200)
    ]
    predictions = training.classify_weather_delay(
        spark, rows.write_tables(tmp_path, saved_examples=records)
    ).collect()
    assert all((row.probability > 0.99) == row.delayed for row in predictions)
    assert np.mean([row.probability for row in predictions]) == approx(1 / 40, abs=1e-7)


@pytest.mark.parametrize("count", [3, 5, 6, 9])
def test_returns_no_rows_when_last_fold_is_empty(spark, tmp_path, count):
    folder = rows.write_tables(
        tmp_path, saved_examples=[rows.example(n) for n in range(count)]
    )
    cv_queries = [
        training.cross_validate_model,
        training.sweep_regularization,
        training.out_of_fold_predictions,
    ]
    assert all(
        query(spark, folder).isEmpty()
        for query in [*cv_queries, examples.shuffle_into_folds]
    )


def test_match_rules_are_compared_on_the_same_departures(spark, awkward_folder):
    sql_by_rule = {
        "as_stored": BUILD_MATCHED_DATASET,
        "true_local_time": MATCH_IN_LOCAL_TIME,
        "in_progress": MATCH_ACTIVE_WEATHER,
        "with_arrival": MATCH_ARRIVAL_WEATHER,
    }
    conn = connect_duckdb(awkward_folder)
    departure_ids = {row[0] for row in conn.sql(BUILD_FULL_DATASET).fetchall()}
    matched_ids = {
        rule: {row[0] for row in conn.sql(sql).fetchall()} & departure_ids
        for rule, sql in sql_by_rule.items()
    }
    results = training.compare_match_rules(spark, awkward_folder).collect()
    assert {row.match_rule: (row.departures, row.matched) for row in results} == {
        rule: (len(departure_ids), len(ids)) for rule, ids in matched_ids.items()
    }

    def load_features(sql: str, prefix: str = "") -> brute.Data:
        return brute.load(
            awkward_folder,
            f"""SELECT d.delay_weather_min, m.{prefix}type AS type, m.{prefix}severity AS severity,
                coalesce(m.{prefix}precip_in, 0) AS precip_in
            FROM ({BUILD_FULL_DATASET}) d LEFT JOIN ({sql}) m USING (departure_id) ORDER BY departure_id""",
        )

    examples_df = rows.create_df(
        spark, "saved_examples", [rows.example(n) for n in departure_ids]
    )
    fold = collect_column_sorted_by_id(
        with_folds(examples_df, ["example_id"], 4, seed=5), "fold"
    )
    for row in results:
        prefixes = ["origin_", "arrival_"] if row.match_rule == "with_arrival" else [""]
        datasets = [
            load_features(sql_by_rule[row.match_rule], prefix) for prefix in prefixes
        ]
        x = np.hstack([datasets[0].x, *(data.x[:, :14] for data in datasets[1:])])
        y = datasets[0].y
        errors = []
        for train in (fold != k for k in range(4)):
            w = np.linalg.solve(
                x[train].T @ x[train] + 0.1 * train.sum() * np.eye(x.shape[1]),
                x[train].T @ y[train],
            )
            errors.append(np.mean((x[~train] @ w - y[~train]) ** 2))
        assert row.mse == approx(np.mean(errors))


@pytest.mark.parametrize(
    ("rule", "start", "end", "airport"),
    [
        ("true_local_time", "15:10", "15:20", "ATL"),
        ("in_progress", "05:00", "11:00", "ATL"),
        ("with_arrival", "12:10", "12:20", "MIA"),
    ],
)
def test_predictive_match_rule_has_lowest_mse(
    spark, tmp_path, rule, start, end, airport
):
    days = [f"2016-01-{day:02d}" for day in range(1, 31)]
    flights = [
        rows.departure(10 * n + k, f"{day} 10:00", delay_weather_min=60.0 * (n % 2))
        for n, day in enumerate(days)
        for k in range(4)
    ]
    storms = [
        rows.event(day, f"{day} {start}", f"{day} {end}", airport_code=airport)
        for day in days[1::2]
    ]
    folder = rows.write_tables(tmp_path, departures=flights, weather_events=storms)
    best, *others = sorted(
        training.compare_match_rules(spark, folder).collect(), key=lambda row: row.mse
    )
    assert (best.match_rule, best.is_best, best.excess_mse) == (rule, True, 0)
    for row in others:
        assert not row.is_best
        assert row.excess_mse == approx(row.mse - best.mse)
        assert row.excess_mse > 3 * row.excess_mse_error
