"""Profiling, sampling and train/test splitting of a saved dataset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.functions.features import severity_feature_index, type_slot
from groundstop.operators import sampling

ID_COLUMNS = ("example_id",)


def value_counts(examples: DataFrame) -> DataFrame:
    """Return the example count and feature index, if any, of each distinct type and severity value."""
    value = F.col("value")
    feature_index = F.when(F.col("field") == "type", type_slot(value)).otherwise(
        severity_feature_index(value)
    )
    return (
        examples.groupBy("type", "severity")
        .count()
        .unpivot("count", ["type", "severity"], "field", "value")
        .groupBy("field", "value")
        .agg(feature_index.alias("slot"), F.sum("count").alias("examples"))
    )


def class_histogram(examples: DataFrame) -> DataFrame:
    """Count examples by type and severity, with each group's share of the dataset and of its type."""
    count = F.col("examples")
    return (
        examples.groupBy("type", "severity")
        .agg(
            type_slot(F.col("type")).alias("type_slot"), F.count("*").alias("examples")
        )
        .withColumn("share", count / examples.count())
        .withColumn(
            "share_of_type", count / F.sum(count).over(Window.partitionBy("type"))
        )
    )


def sample_with_total(examples: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Randomly sample ``sample_size`` examples and add the row count of the full dataset to each."""
    sample = sampling.draw(examples, ID_COLUMNS, sample_size, seed)
    return sample.withColumn("total_examples", F.lit(examples.count()).cast("long"))


def with_train_test_split(
    examples: DataFrame, train_fraction: float, seed: int
) -> DataFrame:
    """Add a ``subset`` column: train with probability ``train_fraction``, otherwise test."""
    is_train = sampling.in_training_set(ID_COLUMNS, train_fraction, seed)
    return examples.withColumn("subset", F.when(is_train, "train").otherwise("test"))


def estimate_mean_delay(examples: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Estimate the mean delay and its standard error per weather type from a random ``fraction`` of the examples."""
    sampled_delay = F.when(
        sampling.in_sample(ID_COLUMNS, fraction, seed), F.col("delay_weather_min")
    )
    return (
        examples.select("type", sampled_delay.alias("drawn"))
        .groupBy("type")
        .agg(
            F.count("*").alias("examples"),
            F.count("drawn").alias("sampled"),
            F.avg("drawn").alias("mean_delay_min"),
            F.try_divide(F.stddev_samp("drawn"), F.sqrt(F.count("drawn"))).alias(
                "standard_error"
            ),
        )
    )
