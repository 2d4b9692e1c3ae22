"""Queries that explore, encode, sample and split the saved examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.errors import TooFewRowsError
from groundstop.jobs import training
from groundstop.jobs.training import FOLD_SEED, FOLDS, TRAIN_FRACTION
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.operators import sampling
from groundstop.operators.folds import with_shuffled_folds
from groundstop.plans import examples
from groundstop.plans.examples import ID_COLUMNS
from groundstop.queries.folder import Tables
from groundstop.session import create_small_dataframe

SAMPLE_SEED = 42
SAMPLE_SHARE = 0.1


def explore_saved_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct weather types and severities in the saved examples, with their feature indexes."""
    return training.explore(spark, Tables(spark, folder).path("saved_examples"))


def weather_type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and fraction of saved examples for each combination of type and severity."""
    return examples.class_histogram(Tables(spark, folder).saved_examples)


def preview_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return a random sample of five saved examples, along with the total row count."""
    return training.preview(
        spark, Tables(spark, folder).path("saved_examples"), seed=SAMPLE_SEED
    )


def encode_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each saved example as a label and 14 features: seven types, six severities and precipitation."""
    df = Tables(spark, folder).saved_examples
    return df.select(
        "example_id",
        F.col(WEATHER_ENCODING.label).alias("label"),
        WEATHER_ENCODING.features().alias("features"),
    )


def shuffle_into_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each example a seeded shuffle position and one of four folds; return no rows if there are too few."""
    try:
        folds_df = with_shuffled_folds(
            Tables(spark, folder).saved_examples, ID_COLUMNS, FOLDS, FOLD_SEED
        )
    except TooFewRowsError:
        folds_df = create_small_dataframe(spark, [], schemas.FOLD_POSITIONS)
    return folds_df.selectExpr(*schemas.FOLD_POSITIONS.names)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the saved examples into training (80%) and test (20%) sets."""
    split_df = examples.with_train_test_split(
        Tables(spark, folder).saved_examples, TRAIN_FRACTION, SAMPLE_SEED
    )
    return split_df.select(
        "example_id", "subset", F.col(WEATHER_ENCODING.label).alias("label")
    )


def decimate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 10% random sample of the saved examples for trial runs."""
    return sampling.sample_rows(
        Tables(spark, folder).saved_examples, ID_COLUMNS, SAMPLE_SHARE, SAMPLE_SEED
    )


def sampled_delay_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean weather delay per type, with its standard error, from a 10% random sample of the examples."""
    return examples.estimate_mean_delay(
        Tables(spark, folder).saved_examples, SAMPLE_SHARE, SAMPLE_SEED
    )
