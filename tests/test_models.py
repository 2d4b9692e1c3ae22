"""Tests for feature encoding, solvers and metrics, using Spark ML and MLlib as reference implementations."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.mllib.regression import (
    LabeledPoint,
    LassoWithSGD,
    LinearRegressionWithSGD,
    RidgeRegressionWithSGD,
)
from pytest import approx

from groundstop.errors import InvalidSetting, ConvergenceError
from groundstop.models import fitting, logistic, scoring
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.linear import Intercept, ModelType, FitConfig, Solver, fit
from groundstop.models.metrics import regression_metrics
from groundstop.queries import scoring as scoring_queries
from groundstop.queries import streams
from groundstop.queries.folder import Tables
from groundstop.shipping import ship_package
from tests import brute, rows


def test_type_and_severity_are_one_hot_encoded(spark):
    event_types = [*brute.TYPES, "None", "blah", "snow", None]
    severities = [*brute.SEVERITIES, "None", "Servere", None]
    cases = [
        (event_type, severity) for event_type in event_types for severity in severities
    ]
    examples = [
        rows.example(n, type=event_type, severity=severity, precip_in=n - 5.0)
        for n, (event_type, severity) in enumerate(cases)
    ]
    for n, features in (
        rows.create_df(spark, "saved_examples", examples)
        .select("example_id", WEATHER_ENCODING.features())
        .collect()
    ):
        event_type, severity = cases[n]
        one_hot = [event_type == name for name in brute.TYPES] + [
            severity == name for name in brute.SEVERITIES
        ]
        assert features == [*map(float, one_hot), n - 5.0]


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0")
@pytest.mark.parametrize("intercept", [Intercept.PENALISED, Intercept.NONE])
@pytest.mark.parametrize(
    ("model_type", "trainer"),
    [
        (ModelType.LINEAR, LinearRegressionWithSGD),
        (ModelType.LASSO, LassoWithSGD),
        (ModelType.RIDGE, RidgeRegressionWithSGD),
    ],
)
def test_gradient_descent_weights_match_mllib_sgd(
    spark, awkward_folder, model_type, trainer, intercept
):
    data = brute.load(awkward_folder)
    config = FitConfig(model_type, 0.1, Solver.DESCENT, intercept)
    points_rdd = spark.sparkContext.parallelize(
        list(map(LabeledPoint, data.y, data.x[:, :14])), 1
    )
    mllib_model = trainer.train(
        points_rdd,
        10_000,
        regParam=config.reg_param,
        intercept=intercept == Intercept.PENALISED,
    )
    model = fit(
        fitting.weather_moments(Tables(spark, awkward_folder).saved_examples), config
    )
    assert [*model.weights, model.intercept] == approx(
        [*mllib_model.weights, mllib_model.intercept], abs=1e-9
    )


def test_gradient_descent_stops_at_iteration_limit(spark):
    moments = fitting.weather_moments(
        rows.create_df(spark, "saved_examples", [rows.example(1, 4.0, precip_in=0.5)])
    )
    model = fit(moments, FitConfig(solver=Solver.DESCENT, iterations=1))
    assert (model.intercept, model.weights) == (
        4.0,
        [0, 0, 0, 0, 0, 3, 0, 3, 0, 0, 0, 0, 0, 1.5],
    )


def test_exact_lasso_is_at_least_as_good_as_spark_ml(spark, awkward_folder):
    examples_df = Tables(spark, awkward_folder).saved_examples
    config = FitConfig(ModelType.LASSO, intercept=Intercept.FREE)
    train_df = examples_df.select(
        array_to_vector(WEATHER_ENCODING.features()).alias("features"),
        examples_df[WEATHER_ENCODING.label].alias("label"),
    )
    spark_model = LinearRegression(
        regParam=0.1, elasticNetParam=1, standardization=False, tol=1e-12
    ).fit(train_df)
    spark_objective = (
        spark_model.summary.meanSquaredError / 2
        + 0.1 * np.abs(spark_model.coefficients.toArray()).sum()
    )
    moments = fitting.weather_moments(examples_df)
    assert (
        spark_objective - 1e-4
        < fit(moments, config).objective(moments, config)
        < spark_objective + 1e-9
    )


def test_metrics_match_spark_regression_evaluator(spark):
    scored_df = spark.createDataFrame(
        [(1.0, 2.0), (3.0, 5.0), (2.0, 1.0)], "prediction double, label double"
    )
    expected = [
        RegressionEvaluator(metricName=name).evaluate(scored_df)
        for name in ("var", "mae", "mse", "rmse", "r2")
    ]
    assert list(regression_metrics(scored_df).first()) == approx(expected)
    assert expected == approx([10 / 9, 4 / 3, 2, 2**0.5, 4 / 13])


def test_baseline_mse_ordering_holds_exactly(spark, folder):
    zero, mean, class_mean = scoring_queries.baseline_metrics(spark, folder).collect()
    assert (mean.explained_variance, mean.r2) == (0, 0)
    assert zero.mse >= mean.mse >= class_mean.mse


@pytest.mark.parametrize(
    "options",
    [
        {"model_type": "TREE"},
        {"solver": "newton"},
        {"intercept": True},
        {"reg_param": -1},
        {"iterations": 0},
    ],
)
def test_fit_config_rejects_invalid_settings(options):
    with pytest.raises(InvalidSetting):
        FitConfig(**options)


@pytest.mark.parametrize(
    "stored", [[], [rows.stored_model("current", 20.0, [0.0] * 13 + [float("nan")])]]
)
def test_no_predictions_when_current_model_is_missing_or_non_finite(
    spark, tmp_path, stored
):
    folder = rows.write_tables(
        tmp_path,
        stored_models=[*stored, rows.stored_model("previous", 20.0, [0.0] * 14)],
        saved_examples=[rows.example(1)],
        departures=[rows.departure(1, "2016-01-01 10:00")],
        weather_events=[rows.event("W-1", "2016-01-01 10:00")],
    )
    batch = [
        scoring_queries.score_examples,
        scoring_queries.score_departures,
        scoring_queries.prediction_calibration,
    ]
    for query in [*batch, streams.stream_delay_alerts, streams.stream_model_error]:
        assert query(spark, folder).isEmpty()
    assert (
        scoring.find_model(Tables(spark, folder).stored_models, "previous").intercept
        == 20
    )


def test_ship_package_adds_single_importable_archive(spark, tmp_path):
    ship_package(spark)
    ship_package(spark)
    [archive] = [
        SparkFiles.get(name.rpartition("/")[2]) for name in spark.sparkContext.listFiles
    ]
    import_script = (
        f"import sys; sys.path.insert(0, {archive!r}); import groundstop.models.fitting"
    )
    subprocess.run([sys.executable, "-c", import_script], cwd=tmp_path, check=True)


def test_metrics_are_numerically_stable_for_large_low_variance_labels(spark):
    examples = [
        rows.example(n, 1e8 + n % 2, type=["Snow", "Fog"][n % 2]) for n in range(8)
    ]
    examples_df = rows.create_df(spark, "saved_examples", examples)
    models_df = rows.create_df(
        spark, "stored_models", [rows.stored_model("mean", 1e8 + 0.5, [0.0] * 14)]
    )
    assert scoring.stored_model_metrics(examples_df, models_df).first()[3:] == approx(
        (0, 0.5, 0.25, 0.5, 0), abs=1e-9
    )
    scored_df = examples_df.selectExpr(
        "100000000.5D AS prediction", "delay_weather_min AS label"
    )
    assert regression_metrics(scored_df).first() == approx(
        (0, 0.5, 0.25, 0.5, 0), abs=1e-7
    )
    assert fitting.feature_correlations(examples_df).where(
        "slot_a = 1 AND slot_b = 14"
    ).first().correlation == approx(1)
    assert dict(
        fitting.feature_group_importance(examples_df).drop("mse_ratio").collect()
    )["type"] == approx(0.25)


def test_solvers_report_non_convergence(spark, awkward_folder, monkeypatch, caplog):
    examples_df = Tables(spark, awkward_folder).saved_examples
    fit(fitting.weather_moments(examples_df), FitConfig(ModelType.LASSO, iterations=2))
    assert "has not converged after 2 iterations" in caplog.text
    monkeypatch.setattr(logistic, "_MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        logistic.delay_probability(examples_df)
