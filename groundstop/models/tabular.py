"""Tabular model that predicts departure delay from destination weather and the flight's elapsed times.

Its input rows are the departure-event pairs from ``plans.destination``. Unlike the weather model, it learns
its categories and numeric feature scaling from the training data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from groundstop import schemas
from groundstop.models.encoding import Encoding, Scale
from groundstop.models.linear import LEAST_SQUARES, LinearModel
from groundstop.models.metrics import Metrics, regression_metrics
from groundstop.models.moments import cell_moments, pool_cells
from groundstop.models.sparse import Cells, fit_encoding, fit_least_squares
from groundstop.models.validation import Trial
from groundstop.operators.folds import SeededOrder, balanced_fold_sizes
from groundstop.operators.joins import Lookup, join_lookup
from groundstop.plans.departures import id_columns
from groundstop.plans.destination import (
    JOIN_KEY,
    key_by_destination_day,
    key_by_start_day,
    join_same_day_events,
)
from groundstop.session import create_small_dataframe
from groundstop.storage import materialize

CATEGORICAL_COLUMNS = ("type", "severity")
ELAPSED_COLUMNS = ("scheduled_elapsed_min", "actual_elapsed_min")
TEST_PARTS = 5

_BASE_ENCODING = Encoding(
    dict.fromkeys(CATEGORICAL_COLUMNS, ()),
    dict.fromkeys(ELAPSED_COLUMNS, Scale()),
    "departure_delay_min",
)
_MEASURES = _BASE_ENCODING.measures


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _pair_id_columns(pairs: DataFrame) -> list[str]:
    return [*id_columns(pairs), "event_id"]


@dataclass(frozen=True)
class SameDayPairs:
    """Same-day departure-event pairs whose label and elapsed times are all non-null."""

    departures: DataFrame
    events: DataFrame

    @cached_property
    def _days(self) -> DataFrame:
        """The ``events`` count per destination, day and weather class, joined to that day's flight moments."""
        moments = cell_moments(
            key_by_destination_day(_drop_nulls(self.departures, _MEASURES)),
            JOIN_KEY,
            _MEASURES,
        )
        grouped_events = key_by_start_day(self.events, CATEGORICAL_COLUMNS).groupBy(
            *JOIN_KEY, *CATEGORICAL_COLUMNS
        )
        return materialize(
            moments.join(
                grouped_events.agg(F.count("*").alias("events")), list(JOIN_KEY)
            ),
            "days",
        )

    def rows(self) -> DataFrame:
        """Return all pairs, reusing the daily aggregates needed for fitting to detect skewed join keys."""
        counts = self._days.groupBy(*JOIN_KEY).agg(F.max("rows"), F.sum("events"))
        return join_same_day_events(
            _drop_nulls(self.departures, _MEASURES),
            self.events,
            CATEGORICAL_COLUMNS,
            counts,
        )

    def of_aircraft(self, tail_number: str, event_columns: Sequence[str]) -> DataFrame:
        """Return the pairs for one aircraft. Only events matching its destinations and flight days are shuffled."""
        aircraft_departures = _drop_nulls(self.departures, _MEASURES).where(
            F.col("tail_number") == tail_number
        )
        flights = materialize(aircraft_departures, "flights")
        join_keys = key_by_destination_day(flights).select(*JOIN_KEY).distinct()
        keyed_events = self.events.withColumn(
            "flight_day", F.col("start_utc").cast("date")
        )
        events = materialize(
            join_lookup(keyed_events, join_keys, JOIN_KEY, ["event_id"]).drop(
                "flight_day"
            ),
            "events",
        )
        return join_same_day_events(
            flights, events, [*CATEGORICAL_COLUMNS, *event_columns]
        )

    def cells(self, first_year_only: bool = False) -> Cells | None:
        """Compute cell moments without building the pairs, by weighting each day's flights by its event count."""
        days = self._days.withColumn("rows", F.col("rows") * F.col("events"))
        if first_year_only:
            days = days.where(
                F.year("flight_day") == days.agg(F.year(F.min("flight_day"))).first()[0]
            )
        return Cells.store(pool_cells(days, CATEGORICAL_COLUMNS, _MEASURES))

    def fit(self) -> LinearModel | None:
        """Fit a least-squares model on all pairs, or return None if there are none."""
        return (cells := self.cells()) and fit_least_squares(cells, _BASE_ENCODING)


def build_model_pairs(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Return the same-day pairs whose label and elapsed times are all non-null."""
    return join_same_day_events(
        _drop_nulls(departures, _MEASURES), events, CATEGORICAL_COLUMNS
    )


def fit(pairs: DataFrame) -> LinearModel | None:
    """Fit least squares on the ``pairs`` with non-null label and elapsed times, or return None if there are none."""
    cells = Cells.store(
        cell_moments(_drop_nulls(pairs, _MEASURES), CATEGORICAL_COLUMNS, _MEASURES)
    )
    return cells and fit_least_squares(cells, _BASE_ENCODING)


def _with_category_lookup(
    pairs: DataFrame,
    category: str,
    mapping: Mapping[str | None, object],
    column_ddl: str,
) -> DataFrame:
    """Add a column, defined by ``column_ddl``, that maps ``category`` through ``mapping`` (null if unmatched)."""
    # Wrap the join key in an array to make the join null-safe.
    entries = [([key], value) for key, value in mapping.items()]
    lookup = Lookup.of_values(
        pairs.sparkSession, entries, f"_value array<string>, {column_ddl}"
    )
    keyed = pairs.withColumn("_value", F.array(category))
    return lookup.join(keyed, ["_value"], _pair_id_columns(pairs), "left").drop(
        "_value"
    )


def encode_by_first_year(departures: DataFrame, events: DataFrame) -> DataFrame:
    """Encode all pairs using the categories and scaling fitted on the earliest year."""
    pairs = SameDayPairs(departures, events)
    encoding = fit_encoding(pairs.cells(first_year_only=True), _BASE_ENCODING)
    df = pairs.rows()
    one_hot_cols = []
    for name, values in encoding.categories.items():
        index_col = f"{name}_slot"
        df = _with_category_lookup(
            df, name, {value: i for i, value in enumerate(values)}, f"{index_col} int"
        )
        one_hot = f"concat(array_repeat(0D, {index_col}), array(1D), array_repeat(0D, {len(values) - 1} - {index_col}))"
        one_hot_cols.append(
            F.expr(
                f"coalesce({one_hot}, array_repeat(0D, {len(values)})) AS {name}_flags"
            )
        )
    scaled_cols = [
        encoding.scaled(f"{name}_elapsed_min").alias(f"{name}_z")
        for name in ("scheduled", "actual")
    ]
    return df.select(
        *_pair_id_columns(df),
        *scaled_cols,
        *one_hot_cols,
        F.col(encoding.label).alias("label"),
    )


def _apply_models(
    pairs: DataFrame, models: Sequence[LinearModel], model_index: Column
) -> DataFrame:
    """Score each row with the model at ``model_index``, adding ``predicted_delay_min`` and ``unseen_category``."""
    model_terms = [model.terms() for model in models]
    coefs = {
        name: F.lit([terms[name] for terms in model_terms])[model_index]
        for name in ("intercept", *ELAPSED_COLUMNS)
    }
    prediction = sum(
        (coefs[name] * F.col(name) for name in ELAPSED_COLUMNS), coefs["intercept"]
    )
    is_unseen = F.lit(False)
    for name in CATEGORICAL_COLUMNS:
        effects = {}
        for i, model in enumerate(models):
            for value in model.encoding.categories[name]:
                effects.setdefault(value, [None] * len(models))[i] = model.weights[
                    model.encoding.slots[name, value]
                ]
        pairs = _with_category_lookup(pairs, name, effects, f"_{name} array<double>")
        effect = F.col(f"_{name}")[model_index]
        prediction = prediction + F.coalesce(effect, F.lit(0.0))
        is_unseen = is_unseen | effect.isNull()
    return pairs.withColumns(
        {"unseen_category": is_unseen, "predicted_delay_min": prediction}
    )


def with_forecast(pairs: DataFrame, model: LinearModel | None) -> DataFrame:
    """Score the ``pairs`` that have both elapsed times. The result is empty if ``model`` is None."""
    valid_pairs = _drop_nulls(pairs, ELAPSED_COLUMNS).where(F.lit(model is not None))
    return _apply_models(
        valid_pairs,
        [model or LinearModel(_BASE_ENCODING, 0.0, [0.0] * len(ELAPSED_COLUMNS))],
        F.lit(0),
    )


def validate(pairs: DataFrame, folds: int, seed: int) -> list[Trial]:
    """Hold out a fifth of those ``pairs`` that have the label and both elapsed times, and cross-validate on the rest.

    The last trial, whose ``fold`` is ``folds``, is fitted to all those folds and tested on the held-out pairs.
    """
    ids = _pair_id_columns(pairs)
    valid_pairs = materialize(
        _drop_nulls(pairs, _MEASURES).select(*ids, *CATEGORICAL_COLUMNS, *_MEASURES),
        "pairs",
    )
    order = SeededOrder(valid_pairs, ids, seed)
    holdout_size = -(-order.count // TEST_PARTS)
    sizes = [*balanced_fold_sizes(order.count - holdout_size, folds), holdout_size]
    folds_df = valid_pairs.withColumn("fold", order.part(sizes))
    cells = Cells.store(
        cell_moments(folds_df, ["fold", *CATEGORICAL_COLUMNS], _MEASURES)
    )
    trials = []
    for fold, size in enumerate(sizes):
        train_folds = [i for i in range(folds) if i != fold]
        model = fit_least_squares(cells.among("fold", train_folds), _BASE_ENCODING)
        trials.append(
            Trial(
                LEAST_SQUARES,
                fold,
                sum(sizes[i] for i in train_folds),
                size,
                model,
                seconds=0.0,
            )
        )
    predictions = _apply_models(
        folds_df, [trial.model for trial in trials], F.col("fold")
    )
    scored = predictions.selectExpr(
        "fold", "predicted_delay_min AS prediction", f"{_BASE_ENCODING.label} AS label"
    )
    metrics_by_fold = {
        fold: Metrics(*values)
        for fold, *values in regression_metrics(scored, ["fold"]).collect()
    }
    return [replace(trial, metrics=metrics_by_fold[trial.fold]) for trial in trials]


def aircraft_forecast(
    pairs: SameDayPairs, model: LinearModel | None, tail_number: str
) -> DataFrame:
    """Return the predicted delay and arrival location for each of one aircraft's pairs."""
    aircraft_pairs = pairs.of_aircraft(tail_number, ["city", "county", "state"])
    return with_forecast(aircraft_pairs, model).select(
        *_pair_id_columns(aircraft_pairs),
        "flight_number",
        "origin_airport",
        F.concat_ws(", ", "city", "county", "state").alias("arrival_location"),
        "predicted_delay_min",
        F.format_string("%.2f minutes", "predicted_delay_min").alias("delay_text"),
    )


def forecast_pairs(
    pairs: DataFrame, model: LinearModel | None, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the IDs, flight number, ``columns`` and predicted delay for each pair that has both elapsed times."""
    return with_forecast(pairs, model).select(
        *_pair_id_columns(pairs), "flight_number", *columns, "predicted_delay_min"
    )


def delays_by_flight_number(forecasts: DataFrame) -> DataFrame:
    """Count the pairs and departures with a predicted delay per flight number in the ``forecast_pairs`` output."""
    per_departure = forecasts.groupBy("departure_id", "flight_number").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("predicted_delay_min") > 0).alias("late"),
        F.max("predicted_delay_min").alias("longest"),
    )
    return per_departure.groupBy("flight_number").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("late").alias("delayed_pairs"),
        F.count_if(F.col("late") > 0).alias("delayed_departures"),
        (F.sum("late") > 0).alias("has_delays"),
        F.max("longest").alias("max_predicted_min"),
    )


def model_to_dataframe(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Serialize the model and its encoding to one row for ``model_from_row``, or no rows if ``model`` is None."""
    if model is None:
        return create_small_dataframe(spark, [], schemas.TABULAR_MODEL)
    encoding = model.encoding
    levels = [list(encoding.categories[name]) for name in CATEGORICAL_COLUMNS]
    means, stddevs = zip(
        *[(scale.mean, scale.deviation) for scale in encoding.numbers.values()],
        strict=True,
    )
    return create_small_dataframe(
        spark,
        [(*levels, means, stddevs, model.intercept, model.weights)],
        schemas.TABULAR_MODEL,
    )


def model_from_row(row: Row) -> LinearModel:
    categories = dict(
        zip(CATEGORICAL_COLUMNS, (tuple(row.types), tuple(row.severities)), strict=True)
    )
    scales = dict(
        zip(_BASE_ENCODING.numbers, map(Scale, row.means, row.deviations), strict=True)
    )
    return LinearModel(
        Encoding(categories, scales, _BASE_ENCODING.label), row.intercept, row.weights
    )
