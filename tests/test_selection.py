"""Tests for model selection and promotion, and for the non-linear model."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from groundstop.jobs import forecasts, training
from groundstop.models import selection
from groundstop.queries import training as queries
from groundstop.sources import archives
from tests import brute, rows
from tests.support import assert_rows_equal, paths, collect_rows


def test_candidates_are_optimal_on_training_years_and_best_is_selected(
    spark, sample_folder
):
    data = brute.load(sample_folder)
    candidates = queries.select_and_promote_model(spark, sample_folder).collect()
    years = data.rows["departure_ts"].dt.year
    *_, validation_year, test_year = sorted(set(years))
    history = data.where(years < validation_year)
    assert len({row[:2] for row in candidates}) == 6
    for row in candidates:
        w, is_ridge = brute.coefficients(row), row.model_type == "RIDGE_REG"
        train = brute.Data(
            history.rows, history.x * [*[1] * 14, row.has_intercept], history.y
        )
        assert (
            w == approx(brute.ridge(train))
            if is_ridge
            else brute.compute_lasso_kkt_violation(train, w, row.reg_param) < 1e-7
        )
        penalty = row.reg_param * (w @ w / 2 if is_ridge else np.abs(w).sum())
        holdout_mses = [
            brute.metrics(data.where(years == year), w)["mse"]
            for year in (validation_year, test_year)
        ]
        objective = brute.metrics(train, w)["mse"] / 2 + penalty
        assert [row.objective, row.validation_mse, row.test_mse] == approx(
            [objective, *holdout_mses]
        )
        assert row.chosen == (
            row
            is min(
                candidates,
                key=lambda candidate: (candidate.validation_mse, *candidate[:2]),
            )
        )
        assert row.promoted == (row.chosen and row.test_mse < row.current_mse)


def test_promotion_archives_replaced_model_and_recomputes_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    def write_dataset(delay: float, years: int = 3) -> str:
        examples = [
            rows.example(n, delay, departure_ts=datetime(2016 + n % years, 1, 1))
            for n in range(9)
        ]
        return rows.write_table(tmp_path / "set", "saved_examples", examples)

    stored_models = [
        rows.stored_model("current", 7.0, [0.0] * 14),
        rows.stored_model("replaced_1", 1.0, [0.0] * 14),
    ]
    models_path = rows.write_table(tmp_path / "models", "stored_models", stored_models)
    output_path = f"{tmp_path}/out"
    assert training.promote(
        spark, write_dataset(7.0, years=2), models_path, output_path
    ).isEmpty()
    assert (
        training.promote(spark, write_dataset(7.0), models_path, output_path)
        .where("promoted")
        .isEmpty()
    )
    assert not Path(output_path, "models").exists()

    dataset_path = write_dataset(30.0)
    promotion_rows = collect_rows(
        training.promote(spark, dataset_path, models_path, output_path)
    )
    published = {
        row.model_name: row
        for row in archives.read_stored_models(spark, f"{output_path}/models").collect()
    }
    assert (sorted(published), published["replaced_2"].intercept) == (
        ["current", "replaced_1", "replaced_2"],
        7.0,
    )
    scored_df = forecasts.score_examples(
        spark, dataset_path, f"{output_path}/models", f"{tmp_path}/scored"
    )
    assert scored_df.first().prediction == approx(30)

    monkeypatch.setattr(selection, "candidates", None)
    assert_rows_equal(
        training.promote(spark, dataset_path, models_path, output_path), promotion_rows
    )
    assert len(list(Path(output_path, "models").iterdir())) == 1
    with pytest.raises(TypeError):
        training.promote(spark, dataset_path, models_path, output_path, penalties=[1.0])
    assert archives.read_stored_models(spark, f"{output_path}/models").count() == 3


def test_nonlinear_model_outperforms_class_mean_baseline_and_reloads(
    spark, sample_folder, tmp_path
):
    (dataset_path,) = paths(sample_folder, "saved_examples")
    holdout_df = training.train_nonlinear(spark, dataset_path, f"{tmp_path}/out")
    examples = brute.load(sample_folder).rows.fillna({"type": "?", "severity": "?"})
    is_train = examples["departure_ts"].dt.year < examples["departure_ts"].dt.year.max()
    train = examples[is_train]
    means = train.groupby(["type", "severity"])["delay_weather_min"].mean()
    expected = [
        (
            row.example_id,
            row.delay_weather_min,
            means.get((row.type, row.severity), train["delay_weather_min"].mean()),
        )
        for row in examples[~is_train].itertuples()
    ]
    assert_rows_equal(holdout_df.drop("prediction"), expected)
    mse_by_name = dict(
        spark.read.parquet(f"{tmp_path}/out/metrics").select("name", "mse").collect()
    )
    assert mse_by_name["model"] == approx(
        holdout_df.selectExpr("avg(pow(prediction - label, 2))").first()[0]
    )
    assert mse_by_name["model"] < mse_by_name["baseline"]
    scored_df = forecasts.score_nonlinear(
        spark, dataset_path, f"{tmp_path}/out/model", f"{tmp_path}/scored"
    )
    assert set(collect_rows(holdout_df.select("example_id", "prediction"))) <= set(
        collect_rows(scored_df.drop("label"))
    )


def test_nonlinear_model_learns_multiplicative_effects_without_label_leakage(
    spark, tmp_path
):
    def make_example(n: int, year: int, **overrides) -> dict:
        event_type = [None, "Snow"][n % 2]
        airport = ["ATL", "ORD"][n // 2 % 2]
        delay = [2.0, 20.0][n % 2] * [1, 3][n // 2 % 2]
        return (
            rows.example(
                n,
                delay,
                type=event_type,
                origin_airport=airport,
                departure_ts=datetime(year, 1, 1),
            )
            | overrides
        )

    examples = [make_example(n, 2016) for n in range(400)] + [
        make_example(n, 2017, delay_weather_min=999.0) for n in range(400, 404)
    ]
    examples.append(make_example(404, 2017, type="New", origin_airport="NEW"))
    holdout_df = queries.train_nonlinear_delay_model(
        spark, rows.write_tables(tmp_path, saved_examples=examples)
    )
    assert [row.prediction for row in sorted(holdout_df.collect())] == approx(
        [2, 20, 6, 60, 22], abs=0.2
    )
