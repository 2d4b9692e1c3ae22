"""Test the tabular model against a least-squares fit on the full table of departure-event pairs."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from groundstop.jobs import forecasts, prepare
from groundstop.models import sparse, tabular
from groundstop.queries import destinations
from groundstop.queries.destinations_sql import MODEL_PAIRS
from groundstop.queries.folder import Tables
from groundstop.queries.shared_sql import FEED_RECORDS, REPORT_RECORDS, scheduled
from groundstop.sources import files
from tests import brute, rows
from tests.support import assert_rows_equal, connect_duckdb, paths

ELAPSED = list(tabular.ELAPSED_COLUMNS)
RAW_FILE_PAIRS_SQL = f"""
WITH {REPORT_RECORDS}, {FEED_RECORDS}, {scheduled("report_records")}
SELECT file_name, d.line_no, event_id, flight_number, tail_number, type, severity, {", ".join(ELAPSED)}
FROM scheduled d JOIN last_feed_records ON airport_code = destination_airport AND start_utc::DATE = flight_day
WHERE scheduled_elapsed_min IS NOT NULL AND actual_elapsed_min IS NOT NULL"""


def compute_pair_predictions(folder: str) -> pd.DataFrame:
    pairs = connect_duckdb(folder).sql(MODEL_PAIRS).df()
    one_hot = pd.get_dummies(pairs[["type", "severity"]], dummy_na=True)
    x = np.column_stack(
        [one_hot, pairs[["scheduled_elapsed_min", "actual_elapsed_min"]]]
    ).astype(float)
    return pairs.assign(
        prediction=x
        @ brute.solve_least_squares(x, pairs["departure_delay_min"].to_numpy())
    )


def write_single_flight_with_events(tmp_path, event_types: list[str]) -> str:
    events = [
        rows.event(f"W-{n}", "2016-01-01 08:00", airport_code="MIA", type=event_type)
        for n, event_type in enumerate(event_types)
    ]
    return rows.write_tables(
        tmp_path,
        departures=[rows.departure(1, "2016-01-01 10:00")],
        weather_events=events,
    )


def test_single_aircraft_forecast(spark, folder):
    pairs = compute_pair_predictions(folder).replace({np.nan: None})
    expected = [
        (pair.departure_id, pair.event_id, pair.flight_number, pair.origin_airport)
        + (
            ", ".join(
                part
                for part in (pair.city, pair.county, pair.state)
                if part is not None
            ),
        )
        + (pair.prediction, f"{pair.prediction:.2f} minutes")
        for pair in pairs[pairs["tail_number"] == "X00007"].itertuples()
    ]
    assert expected
    assert_rows_equal(
        destinations.tail_number_forecast(spark, folder), expected, tolerance=1e-7
    )


def test_unknown_aircraft_is_logged(spark, awkward_folder, caplog):
    assert destinations.tail_number_forecast(spark, awkward_folder, "N404").isEmpty()
    assert "no data for the aircraft N404" in caplog.text


def test_delayed_flights_are_written_and_aggregated(spark, folder, tmp_path):
    pairs = compute_pair_predictions(folder)
    output = str(tmp_path / "delayed")
    expected = []
    for flight_number, group in pairs.groupby("flight_number", dropna=False):
        delayed = group[group["prediction"] > 0]
        counts = (
            len(group),
            len(delayed),
            delayed["departure_id"].nunique(),
            len(delayed) > 0,
        )
        expected.append(
            (
                None if np.isnan(flight_number) else flight_number,
                *counts,
                group["prediction"].max(),
            )
        )
    summary = forecasts.forecast_flights(
        spark, *paths(folder, "departures", "weather_events"), output
    )
    assert_rows_equal(summary, expected, tolerance=1e-7)
    delayed = pairs.loc[pairs["prediction"] > 0, ["departure_id", "event_id"]]
    assert_rows_equal(
        spark.read.parquet(output).select("departure_id", "event_id"),
        delayed.itertuples(index=False),
    )


def test_validation_split_sizes_and_mae(spark, folder):
    pairs = compute_pair_predictions(folder)
    errors = (pairs["prediction"] - pairs["departure_delay_min"]).abs()
    test_size = -(-len(pairs) // 5)
    train_size = len(pairs) - test_size
    fold_sizes = {
        f"fold_{k + 1}": train_size // 5 + (k < train_size % 5) for k in range(5)
    }
    results = destinations.train_tabular_delay_model(spark, folder).collect()
    expected = [
        (name, train_size - size, size) for name, size in fold_sizes.items()
    ] + [("test", train_size, test_size)]
    assert [row[:3] for row in results] == expected
    for row in results:
        assert row.mae == approx(
            errors.mean(), abs=4 * errors.std() / row.test_rows**0.5
        )


@pytest.mark.parametrize(("pairs", "evaluations"), [(6, 0), (7, 6)])
def test_validation_requires_at_least_seven_pairs(spark, tmp_path, pairs, evaluations):
    folder = write_single_flight_with_events(tmp_path, ["Snow"] * pairs)
    assert destinations.train_tabular_delay_model(spark, folder).count() == evaluations


def test_category_encoding_is_fitted_on_training_rows_only(spark, tmp_path):
    tables = Tables(
        spark,
        write_single_flight_with_events(tmp_path, [f"Kind {n}" for n in range(20)]),
    )
    for trial in tabular.validate(
        tabular.build_model_pairs(tables.departures, tables.weather_events),
        folds=5,
        seed=42,
    ):
        assert len(trial.model.encoding.categories["type"]) == trial.train_rows


def test_saved_model_forecasts_match_fitted_model(spark, awkward_folder, tmp_path):
    archives = paths(awkward_folder, "departures", "weather_events")
    tables = Tables(spark, awkward_folder)
    forecasts.train_tabular(spark, *archives, str(tmp_path / "model"))
    final_model = tabular.validate(
        tabular.build_model_pairs(tables.departures, tables.weather_events),
        folds=5,
        seed=42,
    )[-1].model
    assert_rows_equal(
        forecasts.forecast_aircraft(
            spark, *archives, "N2", model=str(tmp_path / "model")
        ),
        tabular.aircraft_forecast(
            tabular.SameDayPairs(tables.departures, tables.weather_events),
            final_model,
            "N2",
        ),
    )


def test_high_cardinality_event_types(spark, tmp_path):
    event_types = [f"Kind {n:04d}" for n in range(5_000)]
    flights = [
        rows.departure(
            n,
            "2016-01-01 10:00",
            destination_airport=event_type,
            departure_delay_min=n % 7 - 3.5,
        )
        | {"tail_number": "X00007" if n % 1_000 == 0 else "N1"}
        for n, event_type in enumerate(event_types)
    ]
    events = [
        rows.event(
            event_type, "2016-01-01 08:00", airport_code=event_type, type=event_type
        )
        for event_type in event_types
    ]
    folder = rows.write_tables(tmp_path, departures=flights, weather_events=events)
    delays = {
        flight["departure_id"]: flight["departure_delay_min"] for flight in flights
    }

    flight_summary = destinations.delayed_flights_by_number(spark, folder)
    assert_rows_equal(
        flight_summary.selectExpr("int(flight_number)", "max_predicted_min"),
        delays.items(),
    )
    aircraft_forecast = destinations.tail_number_forecast(spark, folder).select(
        "departure_id", "predicted_delay_min"
    )
    assert_rows_equal(aircraft_forecast, list(delays.items())[::1_000])
    encoded = destinations.encode_tabular_features(spark, folder)
    one_hot = encoded.selectExpr(
        "departure_id", "size(type_flags)", "array_position(type_flags, 1D)"
    )
    assert_rows_equal(one_hot, [(n, 5_000, n + 1) for n in delays])
    # Every held-out type is unseen in training, so its prediction is close to the mean delay of -0.5.
    errors = [
        row.mae
        for row in destinations.train_tabular_delay_model(spark, folder).collect()
    ]
    assert errors == approx([12 / 7] * 6, abs=0.15)


def test_distributed_fit_matches_in_memory_fit(spark, monkeypatch):
    pairs = spark.range(0, 60, 1, 2).selectExpr(
        "nullif(string(id % 3), '0') AS type",
        "'Light' AS severity",
        "double(id % 7) AS scheduled_elapsed_min",
        "100D AS actual_elapsed_min",
        "double(id % 11) AS departure_delay_min",
    )
    in_memory = tabular.fit(pairs)
    monkeypatch.setattr(sparse, "CELLS_IN_MEMORY", 0)
    distributed = tabular.fit(pairs)
    assert [distributed.intercept, *distributed.weights] == approx(
        [in_memory.intercept, *in_memory.weights]
    )


def test_forecast_from_downloads_matches_minimum_norm_solution(spark, folder):
    train, inference = (
        connect_duckdb(folder).sql(sql).df().replace({np.nan: None})
        for sql in (MODEL_PAIRS, RAW_FILE_PAIRS_SQL)
    )

    def build_features(pairs: pd.DataFrame) -> np.ndarray:
        one_hot = [
            [value == category for value in pairs[name]]
            for name in tabular.CATEGORICAL_COLUMNS
            for category in set(train[name])
        ]
        scaled = (pairs[ELAPSED] - train[ELAPSED].mean()) / train[ELAPSED].std(
            ddof=0
        ).replace(0, 1)
        return np.column_stack([*one_hot, scaled]).astype(float)

    x = build_features(train)
    y = train["departure_delay_min"].to_numpy(float)
    predictions = y.mean() + (
        build_features(inference) - x.mean(axis=0)
    ) @ brute.solve_least_squares(x - x.mean(axis=0), y - y.mean())
    unseen = build_features(inference)[:, :-2].sum(axis=1) < 2
    expected = inference.iloc[:, :5].assign(unseen=unseen, prediction=predictions)
    assert len(expected)
    assert_rows_equal(
        destinations.forecast_from_merged_files(spark, folder),
        expected.itertuples(index=False),
        1e-7,
    )


def test_merged_csv_limits_rows_per_part_and_matches_archive_training(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "CSV_PART_ROWS", 500)
    archives = paths(awkward_folder, "departures", "weather_events")
    merged_path = f"{tmp_path}/merged"
    pairs = prepare.merge_destinations(spark, *archives, merged_path)
    assert (
        pairs.groupBy("_metadata.file_name").count().selectExpr("max(count)").first()[0]
        == 500
    )
    archive_metrics = forecasts.train_tabular(spark, *archives, f"{tmp_path}/first")
    assert_rows_equal(
        forecasts.train_merged(spark, merged_path, f"{tmp_path}/model"), archive_metrics
    )
    columns = "departure_id", "event_id", "predicted_delay_min"
    csv_forecast = forecasts.forecast_merged(
        spark, merged_path, f"{tmp_path}/model", f"{tmp_path}/out", "N2"
    ).select(*columns)
    labelled = csv_forecast.join(
        pairs.where("departure_delay_min IS NULL"), "departure_id", "left_anti"
    )
    assert_rows_equal(
        labelled,
        forecasts.forecast_aircraft(
            spark, *archives, "N2", model=f"{tmp_path}/model"
        ).select(*columns),
    )


def test_unseen_type_is_flagged_and_strings_round_trip_through_merged_csv(
    spark, tmp_path
):
    for name, event_types in {
        "known": ["Snow", None, "\uffff"],
        "new": ["Snow", None, "\uffff", ""],
    }.items():
        archives = paths(
            write_single_flight_with_events(tmp_path / name, event_types),
            "departures",
            "weather_events",
        )
        merged = prepare.merge_destinations(spark, *archives, f"{tmp_path}/{name}.csv")
        assert_rows_equal(
            merged.select("type"), [(event_type,) for event_type in event_types]
        )
    forecasts.fit_merged(spark, f"{tmp_path}/known.csv", f"{tmp_path}/model")
    forecast = forecasts.forecast_merged(
        spark, f"{tmp_path}/new.csv", f"{tmp_path}/model", f"{tmp_path}/out"
    )
    assert_rows_equal(forecast.where("unseen_category").select("event_id"), [("W-3",)])
