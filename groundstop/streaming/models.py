"""Streaming jobs that monitor and refit the weather model as labelled examples arrive.

Both are streaming aggregations with bounded state: one row per month for monitoring, at most 56 cells for refitting.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundstop import schemas
from groundstop.models import fitting, scoring
from groundstop.models.encoding import WEATHER_ENCODING
from groundstop.models.linear import PENALTY, ModelType, FitConfig
from groundstop.models.moments import Moments, collect_cells, aggregate_encoded_cells
from groundstop.session import SHUFFLE_PARTITIONS, clone_session, create_small_dataframe
from groundstop.sources import archives
from groundstop.sources.tables import VersionedTable
from groundstop.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    start,
    await_termination,
    read_file_stream,
)


def _read_examples_stream(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream examples in a cloned session with one state partition, since partial aggregation leaves few rows."""
    return read_file_stream(
        clone_session(spark, {SHUFFLE_PARTITIONS: "1"}),
        path,
        schemas.SAVED_EXAMPLES,
        files_per_batch,
    )


def _publish_after_each_batch(
    aggregates_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    output: str,
    poll_seconds: int | None,
) -> DataFrame:
    """Replace ``table`` with the transformed running aggregates after each batch. Batch replays are idempotent."""
    writer = aggregates_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.write(transform(batch_df))
    )
    await_termination(start(writer, output, poll_seconds))
    return (
        table.read()
        if table.exists()
        else create_small_dataframe(table.spark, [], table.schema)
    )


def monitor_error(
    spark: SparkSession,
    examples: str,
    models: str,
    output: str,
    model_name: str = scoring.CURRENT_MODEL,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track a stored model's bias and error by departure month.

    Each example is scored once, using the model loaded at the start of that run. Writes and returns
    the ``months`` table under ``output``.
    """
    model = scoring.find_model(archives.read_stored_models(spark, models), model_name)
    monthly_error_df = scoring.monthly_error(
        _read_examples_stream(spark, examples, files_per_batch), model
    )
    if model is None:
        # Starting the query would checkpoint files as processed without scoring them.
        return create_small_dataframe(spark, [], monthly_error_df.schema)
    table = VersionedTable(spark, f"{output}/months", monthly_error_df.schema)
    return _publish_after_each_batch(
        monthly_error_df, lambda df: df, table, output, poll_seconds
    )


def refit(
    spark: SparkSession,
    examples: str,
    output: str,
    reg_param: float = PENALTY,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Refit an exact ridge model on all examples so far after each batch, reading each example only once.

    Each fit is published to ``models`` under ``output`` as the current model for scoring. Returns the latest model.
    """
    fit_configs = {scoring.CURRENT_MODEL: FitConfig(ModelType.RIDGE, reg_param)}

    def fit_model(batch_df: DataFrame) -> DataFrame:
        cells = collect_cells(batch_df)
        return fitting.fit_models_from_moments(
            spark, Moments.of(WEATHER_ENCODING, cells) if cells else None, fit_configs
        )

    aggregates_df = aggregate_encoded_cells(
        _read_examples_stream(spark, examples, files_per_batch), WEATHER_ENCODING
    )
    table = VersionedTable(spark, f"{output}/models", schemas.FITTED_MODELS)
    return _publish_after_each_batch(
        aggregates_df, fit_model, table, output, poll_seconds
    )
