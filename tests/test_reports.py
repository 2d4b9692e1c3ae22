"""Test reports and data quality checks against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, timedelta

import pytest

from groundstop.queries.catalog import run_query
from tests import rows
from tests.rows import at, departure, event, example
from tests.support import assert_rows_equal

SNOW_MODEL = [
    rows.stored_model("current", 1.0, [0, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0, 0, 0, 10])
]


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: run_query(
        spark, name, rows.write_tables(tmp_path, **tables)
    )


def make_flight_leg(
    departure_id: int,
    tail_number: str | None,
    hour: int,
    route: str,
    weather_delay=0.0,
    late_aircraft_delay=0.0,
    **overrides,
) -> dict:
    departure_time = at("1969-12-01") + timedelta(hours=hour)
    overrides = {
        "delay_weather_min": weather_delay,
        "delay_late_aircraft_min": late_aircraft_delay,
        "destination_airport": route[1],
    } | overrides
    return departure(
        departure_id, departure_time, route[0], tail_number=tail_number, **overrides
    )


def test_overlapping_report_periods(query):
    atl1, atl2, atl3, jfk1 = (
        f"{name}_Detailed_Statistics_Departures"
        for name in ("ATL1", "ATL2", "ATL3", "JFK1")
    )
    flights_by_file = {
        atl1: [(1, 1), (1, 10), (1, 10), ("", 10)],
        atl2: [("001.0", 10), ("", 10), (2, 10), (1, 30)],
        atl3: [(9, 11), (9, 12)],
        jfk1: [(1, 10)],
    }
    records_by_file = {
        name: [rows.record(n, f"2016-01-{day:02d}") for n, day in flights]
        for name, flights in flights_by_file.items()
    }
    lines = [
        line
        for name, records in records_by_file.items()
        for line in rows.report(name, records)
    ]
    dates = {day: date(2016, 1, day) for day in (10, 11, 12)}
    expected = [
        (atl1, atl2, "AA", "ATL", dates[10], dates[10], 2),
        (atl2, atl3, "AA", "ATL", dates[11], dates[12], 0),
    ]
    assert_rows_equal(query("overlapping_report_periods", report_lines=lines), expected)


def test_airport_code_losses(query):
    feed = rows.feed(
        rows.feed_line("W-1", "2016-01-01 10:00:00", code)
        for code in ("KJFK", "KJFK", "KATL", "KKK")
    )
    flights = [
        rows.record(1, f"2016-01-01 {time}")
        for time in ("09:00", "09:01", "10:59", "11:00")
    ]
    lines = rows.report(
        "JFK_Detailed_Statistics_Departures",
        [*flights, rows.record(2, weather_delay="")],
    )
    expected = [("KJFK", "JF", "JFK", 2, 4, 2), ("KKK", None, "KK", 1, 0, 0)]
    assert_rows_equal(
        query("airport_code_losses", weather_feed=feed, report_lines=lines), expected
    )


def test_airport_year_coverage(query):
    times = [
        "2016-12-31 23:59",
        "2016-12-31 01:00",
        "2016-12-30 10:00",
        "2017-01-01 00:00",
    ]
    flights = [departure(n, time) for n, time in enumerate(times)] + [
        departure(9, times[0], flight_date="02/30/2016")
    ]
    events = [event("W-1", "2016-12-31 12:00")] * 2 + [
        event("W-2", "2016-06-01"),
        event("W-3", None),
    ]
    events.append(event("W-4", times[3], airport_code="atl"))
    expected = [
        ("ATL", 2016, 3, 2, 1, "both"),
        ("ATL", 2017, 1, 0, 0, "departures_only"),
    ]
    expected.append(("atl", 2017, 0, 1, 0, "weather_only"))
    assert_rows_equal(
        query("airport_year_coverage", departures=flights, weather_events=events),
        expected,
    )


def test_station_directory(query):
    events = [event("W-1", "2016-01-01", lat=1.0, lng=2.0, city="Old")] * 2 + [
        event("W-10", "2016-02-01", lat=1.5, lng=2.0, city="Moved"),
        event("W-9", "2016-02-01", lat=3.0, state="GA"),
        event("W-99", None, lat=9.0, lng=9.0),
        event("W-5", "2016-03-01", airport_code=None),
    ]
    station = (
        "ATL",
        "US/Eastern",
        3.0,
        None,
        None,
        None,
        "GA",
        None,
        3,
        at("2016-01-01"),
        at("2016-02-01"),
        2,
    )
    assert_rows_equal(query("station_directory", weather_events=events), [station])


def test_dedupe_departures(query):
    variants = [
        {},
        {},
        {"tail_number": None},
        {"carrier_code": "aa"},
        {"flight_date": None},
        {"flight_date": None},
    ]
    flights = [
        departure(n, "2016-01-01", flight_number=7.0) | overrides
        for n, overrides in enumerate(variants)
    ]
    deduped_df = query("dedupe_departures", departures=flights).select(
        "departure_id", "tail_number", "versions"
    )
    assert_rows_equal(deduped_df, [(2, None, 3), (3, "N1", 1), (5, "N1", 2)])


def test_prediction_calibration(query):
    examples = [
        example(4, 8.0, precip_in=1.0),
        example(2, 6.0),
        example(1, 0.0),
        example(3, -1.0, type="Fog"),
    ]
    deciles = [
        (0, 1.0, -1.0, 0.0),
        (2, 3.0, 0.0, 0.0),
        (5, 3.0, 6.0, 1.0),
        (7, 13.0, 8.0, 1.0),
    ]
    expected = [
        (decile, 1, *[prediction] * 3, label, share)
        for decile, prediction, label, share in deciles
    ]
    assert_rows_equal(
        query(
            "prediction_calibration", saved_examples=examples, stored_models=SNOW_MODEL
        ),
        expected,
    )


def test_residuals_by_airport(query):
    examples = [
        example(5, 0.0),
        example(4, 6.0),
        example(6, 3.0),
        example(7, 1.0, departure_ts=at("2017-01-01")),
    ]
    expected = [
        ("ATL", 2016, 3, 3.0, 3.0, 0.0, 2.0, 6**0.5, 4),
        ("ATL", 2017, 1, 1.0, 3.0, 2.0, 2.0, 2.0, 7),
    ]
    assert_rows_equal(
        query(
            "residuals_by_airport", saved_examples=examples, stored_models=SNOW_MODEL
        ),
        expected,
    )


def test_encode_tabular_features(query):
    flight_data = [
        ("2015", 0.0),
        ("2016", 100.0),
        ("2016", 140.0),
        ("2016", None),
        ("2017", 180.0),
    ]
    flights = [
        departure(n, f"{year}-01-01", scheduled_elapsed_min=duration)
        for n, (year, duration) in enumerate(flight_data)
    ]
    event_data = [
        ("a", "2016", None),
        ("b", "2016", "fog"),
        ("c", "2016", "Snow"),
        ("d", "2017", "Hail"),
    ]
    events = [
        event(event_id, f"{year}-01-01", airport_code="MIA", type=event_type)
        for event_id, year, event_type in event_data
    ]
    one_hot = {"a": [0.0, 0.0, 1.0], "b": [0.0, 1.0, 0.0], "c": [1.0, 0.0, 0.0]}
    expected = [
        (n, event_id, z_score, 0.0, one_hot[event_id], [1.0], 0.0)
        for n, z_score in [(1, -1.0), (2, 1.0)]
        for event_id in one_hot
    ]
    expected.append((4, "d", 3.0, 0.0, [0.0] * 3, [1.0], 0.0))
    assert_rows_equal(
        query("encode_tabular_features", departures=flights, weather_events=events),
        expected,
    )


def test_untimed_merge_summary(query):
    flight_data = [("A", 10.0), ("A", None), ("B", 40.0), ("C", None), (None, 5.0)]
    flights = [
        departure(
            n, "2016-01-01", destination_airport=airport, departure_delay_min=delay
        )
        for n, (airport, delay) in enumerate(flight_data)
    ]
    event_data = [
        ("1", "A", "Snow"),
        ("1", "A", "Snow"),
        ("2", "B", "Snow"),
        ("3", "C", None),
        ("4", None, "Fog"),
    ]
    events = [
        event(event_id, None, airport_code=code, type=event_type)
        for event_id, code, event_type in event_data
    ]
    expected = [("Snow", "Light", 5, 2, 20.0), (None, "Light", 1, 1, None)]
    assert_rows_equal(
        query("untimed_merge_summary", departures=flights, weather_events=events),
        expected,
    )
