"""Queries that fit and validate weather delay models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.errors import TooFewRowsError
from groundstop.jobs import training
from groundstop.jobs.training import FOLD_SEED, FOLDS
from groundstop.models import fitting, logistic, match_rules, validation
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.linear import PENALTY, RIDGE, ModelType, FitConfig, Solver
from groundstop.operators.folds import with_folds
from groundstop.plans.examples import ID_COLUMNS
from groundstop.queries.examples import SAMPLE_SEED
from groundstop.queries.folder import Tables
from groundstop.session import create_small_dataframe

RIDGE_DESCENT_PENALTIES = (0.1, 10.0, 100.0)


def train_holdout_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train linear, lasso and ridge models on 80% of the saved examples and evaluate them on the rest."""
    try:
        trials = training.train(
            spark, Tables(spark, folder).path("saved_examples"), seed=SAMPLE_SEED
        )
    except TooFewRowsError:
        trials = validation.trials_to_dataframe(spark, [])
    return trials.drop("fold", "diverged", "seconds")


def cross_validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run four-fold cross-validation of the linear model and return weights and metrics per fold."""
    try:
        trials = training.cross_validate(
            spark, Tables(spark, folder).path("saved_examples"), seed=FOLD_SEED
        )
    except TooFewRowsError:
        trials = validation.trials_to_dataframe(spark, [])
    return trials.drop("model_type", "reg_param", "diverged", "seconds")


def _run_sweep(spark: SparkSession, folder: str, solver: Solver) -> DataFrame:
    try:
        return Tables(spark, folder).run(
            training.sweep, "saved_examples", solver=solver
        )
    except TooFewRowsError:
        return validation.compare_candidates(
            validation.trials_to_dataframe(spark, []), schemas.MODEL_SETTING.names
        )


def sweep_regularization(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate lasso and ridge over nine penalties, plus the linear model, and flag the best configuration."""
    return _run_sweep(spark, folder, Solver.EXACT)


def sweep_by_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Run the regularization sweep with gradient descent to show where it misses the optimum or diverges."""
    return _run_sweep(spark, folder, Solver.DESCENT)


def match_and_fit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Match and encode the archives, fit a ridge model and return its weights, with the intercept last."""
    model = Tables(spark, folder).run(
        training.match_and_fit, "departures", "weather_events"
    )
    return fitting.explode_coefficients(model).select("slot", "weight", "examples")


def _fit_descent_weights(
    spark: SparkSession, folder: str, model_type: ModelType, *penalties: float
) -> DataFrame:
    configs = [FitConfig(model_type, penalty, Solver.DESCENT) for penalty in penalties]
    return fitting.explode_coefficients(
        fitting.fit_models(Tables(spark, folder).saved_examples, configs)
    )


def fit_linear_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model by full-batch gradient descent and return its weights, with the intercept last."""
    return _fit_descent_weights(spark, folder, ModelType.LINEAR, 0.0).select(
        "slot", "weight"
    )


def fit_lasso_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Fit lasso (penalty 0.1) by proximal gradient descent and return its weights, with the intercept last."""
    return _fit_descent_weights(spark, folder, ModelType.LASSO, PENALTY).select(
        "slot", "weight"
    )


def fit_ridge_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ridge weights by gradient descent with penalties 0.1, 10 and 100, flagging fits that diverge."""
    weights = _fit_descent_weights(
        spark, folder, ModelType.RIDGE, *RIDGE_DESCENT_PENALTIES
    )
    return weights.select("reg_param", "slot", "weight", "diverged")


def fit_converged_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear, lasso and ridge models with an unpenalized intercept to convergence, and save them."""
    models = Tables(spark, folder).run(training.fit, "saved_examples")
    return models.select(
        "model_type", "reg_param", "objective", "intercept", "weights", "mse"
    )


def fit_airport_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one ridge model per airport, since the same weather affects airports differently."""
    return Tables(spark, folder).run(training.fit_airports, "saved_examples")


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold ridge prediction for each saved example, or no rows if there are too few examples."""
    try:
        examples = with_folds(
            Tables(spark, folder).saved_examples, ID_COLUMNS, FOLDS, FOLD_SEED
        )
    except TooFewRowsError:
        return create_small_dataframe(spark, [], schemas.FOLD_PREDICTIONS)
    prediction = validation.out_of_fold_prediction(examples, RIDGE)
    return examples.select(
        "example_id",
        "fold",
        F.col(WEATHER_ENCODING.label).alias("label"),
        prediction.alias("prediction"),
    )


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each year, evaluate a ridge model trained on all earlier years."""
    trials = validation.trials_to_dataframe(
        spark, validation.backtest(Tables(spark, folder).saved_examples, RIDGE)
    )
    return trials.selectExpr(
        "fold AS year", "train_rows", "test_rows", *schemas.METRICS.names
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the features and label to identify predictive and collinear features."""
    return fitting.feature_correlations(Tables(spark, folder).saved_examples)


def feature_group_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature group importance by refitting without weather type, severity or precipitation."""
    return fitting.feature_group_importance(Tables(spark, folder).saved_examples)


def classify_weather_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each example's probability of weather delay by logistic regression, since the label is mostly zero."""
    examples = Tables(spark, folder).saved_examples
    is_delayed = F.col(WEATHER_ENCODING.label) > 0
    return examples.select(
        "example_id",
        is_delayed.alias("delayed"),
        logistic.delay_probability(examples).alias("probability"),
    )


def compare_match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which way of attaching weather gives the ridge model with the least cross-validated error."""
    tables = Tables(spark, folder)
    try:
        return match_rules.compare_rules(
            tables.departures, tables.weather_events, FOLDS, FOLD_SEED
        )
    except TooFewRowsError:
        return create_small_dataframe(spark, [], schemas.RULE_COMPARISON)


def select_and_promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select the model type and intercept option on past years, and promote the model if it beats the current one."""
    return Tables(spark, folder).run(
        training.promote, "saved_examples", "stored_models"
    )


def train_nonlinear_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the latest year from weather, airport and time features, with the weather class mean as a baseline."""
    return Tables(spark, folder).run(training.train_nonlinear, "saved_examples")
