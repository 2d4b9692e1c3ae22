"""Small synthetic test tables covering edge cases: ties, boundary values and malformed records."""

import math
from datetime import datetime, timedelta
from random import Random

from groundstop.functions.features import SEVERITIES, WEATHER_TYPES
from groundstop.sources.reports import COLUMN_HEADERS
from tests import rows

AIRPORTS = ["ATL", "ATL", "ATL", "MIA", "MIA", "JFK", "KOA", "atl", "DRY"]
STATIONS = ["ATL", "ATL", "ATL", "MIA", "MIA", "JF", "atl", " ATL", "", "FAR", None]
EVENT_TYPES = [
    *WEATHER_TYPES,
    "Rain",
    "Snow",
    "None",
    "snow",
    " Fog",
    "Grésil",
    "",
    None,
]
EVENT_SEVERITIES = [*SEVERITIES, "Heavy", "Severe", "None", "Heavy ", "Servere", None]
PLACES = [
    "Town",
    'The "Old" Strip',
    "North, East",
    " padded ",
    "two\nlines",
    "back\\slash",
    "🌩",
    "",
    None,
]
TIME_ZONES = [
    "US/Eastern",
    "US/Eastern",
    "US/Central",
    "Asia/Kathmandu",
    "Unknown",
    "CST",
    "us/eastern",
    "+02:00",
    None,
]

# Two year boundaries (one is the Unix epoch) and both US daylight saving time transitions.
BASE_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(1970, 1, 1),
    datetime(2022, 3, 13, 4),
    datetime(2021, 11, 7, 3),
]


def _random_minute(rng: Random) -> datetime:
    offset = rng.choice(
        [10 * rng.randint(-12, 12), 30 * rng.randint(-20, 20), rng.randint(-4000, 4000)]
    )
    return rng.choice(BASE_TIMESTAMPS) + timedelta(minutes=offset)


def _random_timestamp(rng: Random) -> datetime:
    return _random_minute(rng) + timedelta(
        microseconds=rng.choice([0, 0, 0, 0, 0, 1, -1, 30_000_000, 59_500_000])
    )


def _generate_departures(rng: Random) -> list[dict]:
    choice, records = rng.choice, []
    for departure_id in rng.sample(range(-50, 5000), 1500):
        row = rows.departure(
            departure_id,
            _random_minute(rng),
            choice(AIRPORTS),
            carrier_code=choice(["AA", "AA", "DL", "aa", "ZZ", None]),
            flight_number=choice([1.0, 2.0, 3.0, 139.0, None]),
            tail_number=choice(
                ["X00007", "X00007", "N2", "N3", "n2", "UNKNOWN", "", None]
            ),
            destination_airport=choice([*AIRPORTS, None]),
            actual_departure_time=choice(["10:00", "10:00", "", None]),
            scheduled_elapsed_min=choice(
                [60.0, 90.0, 120.9, 300.0, 1.0, 0.5, 1440.5, 1441.0, -30.0, None]
            ),
            actual_elapsed_min=choice([55.0, 100.0, 131.0, 290.0, None]),
            departure_delay_min=choice([-30.0, -9.0, -4.0, 0.0, 12.0, 35.0, None]),
            delay_carrier_min=choice([0.0, 7.0, None]),
            delay_weather_min=choice([0.0, 0.0, 0.0, 5.0, 15.0, 90.5, -3.0, None]),
            delay_late_aircraft_min=choice([0.0, 20.0, 45.0, 45.0, -1.0, None]),
        )
        if rng.random() < 0.06:
            row["flight_date"] = choice(
                [
                    "02/30/2022",
                    "2021-12-31",
                    "1/1/2022",
                    "01/01/22",
                    " 01/01/2022",
                    "",
                    None,
                ]
            )
        if rng.random() < 0.06:
            row["scheduled_departure_time"] = choice(
                ["24:00", "TBD", "9:00", "10:60", "10:00\n", "10:00:00", None]
            )
        records.append(
            choice(records) | {"departure_id": departure_id}
            if records and rng.random() < 0.1
            else row
        )
    return [
        *records,
        rows.departure(6000, "2019-05-05 10:00"),
        rows.departure(6001, "2020-02-29 23:59"),
    ]


def _generate_weather_events(rng: Random) -> list[dict]:
    choice, records = rng.choice, []
    for event_no in range(700):
        start = _random_timestamp(rng)
        duration = timedelta(
            minutes=choice(
                [0, 0.25, 10, 15, 30, 30, 60, 90, 240, -20] * 6 + [1440, 3000]
            )
        )
        row = rows.event(
            f"W-{event_no}",
            start,
            start + duration,
            airport_code=choice(STATIONS),
            type=choice(EVENT_TYPES),
            severity=choice(EVENT_SEVERITIES),
            precip_in=choice([0.0, 0.0, 0.03, 0.5, 2.25, -9.99]),
            timezone=choice(TIME_ZONES),
            lat=choice([33.6, 33.6, 0.0, -0.0, None]),
            lng=choice([-84.4, -84.5, None]),
            city=choice(PLACES),
            county=choice(PLACES),
            state=choice(["GA", None]),
            zip=choice(["30320.0", "00501", None]),
        )
        if rng.random() < 0.12:
            row[choice(["start_utc", "end_utc", "precip_in"])] = None
        records += [row] * choice([1, 1, 1, 1, 2, 3])
    records.append(
        rows.event(
            "W-years", "2020-01-01 00:00:01", "2022-01-01 00:30", airport_code="MIA"
        )
    )
    return rng.sample(records, len(records))


def _format_csv_line(rng: Random, fields: list[str]) -> str:
    quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    needs_quotes = [
        "," in field or '"' in field or rng.random() < 0.03 for field in fields
    ]
    return ",".join(
        q if needed else f
        for f, q, needed in zip(fields, quoted, needs_quotes, strict=True)
    )


def _maybe_corrupt_fields(rng: Random, fields: list[str]) -> list[str]:
    """Randomly truncate a record, append a field, corrupt one field, or leave it unchanged."""
    draw = rng.random()
    if draw < 0.04:
        return fields[: rng.randrange(1, len(fields))]
    if draw < 0.08:
        return [*fields, rng.choice(["", "extra"])]
    if draw < 0.35:
        bad_values = [
            "",
            "",
            "n/a",
            "1e3",
            " 5",
            "5.",
            ".5",
            "+5",
            "1,5",
            "٣",
            "-0",
            " SOURCE x",
            "2022-02-30 10:00:00",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(bad_values)
    return fields


def _generate_report(rng: Random, file_name: str, columns: list[str]) -> list[dict]:
    choice, lines = rng.choice, []
    for _ in range(choice([3, 40, 80])):
        departure_ts = _random_minute(rng)
        values = {
            "carrier_code": choice(["AA", "AA", "DL"]),
            "flight_date": f"{departure_ts:%m/%d/%Y}",
            "flight_number": choice(["1", "2.0", "0139", "139.0", ""]),
            "tail_number": choice(["N2", 'N"3', " N,4 "]),
            "destination_airport": choice(["MIA", "ATL", ""]),
            "scheduled_departure_time": f"{departure_ts:%H:%M}",
            "delay_weather_min": choice(["0", "12", "-1.5"]),
        }
        lines.append(
            _format_csv_line(
                rng,
                _maybe_corrupt_fields(
                    rng, [values.pop(column, "7") for column in columns]
                ),
            )
        )
    header = _format_csv_line(
        rng, [COLUMN_HEADERS.get(column, column) for column in columns]
    )
    return rows.report(
        file_name,
        [*lines, "", " SOURCE: a bureau", ',," SOURCE, quoted"', "SOURCE"],
        header,
    )


def _generate_report_lines(rng: Random) -> list[dict]:
    columns = list(COLUMN_HEADERS)
    layouts = [
        columns,
        columns,
        columns[::-1],
        columns[:13],
        ["Gate", *columns, "flight_number"],
    ]
    lines = []
    for file_no, airport in enumerate(
        ["ATL", "ATL", "ATL", "ATL", "ATL", "JFK", "JFK", "KOA", "MIA", "Åre"]
    ):
        lines += _generate_report(
            rng,
            f"{airport}_Detailed_Statistics_Departures_{file_no}.csv",
            layouts[file_no % 5],
        )
    lines += _generate_report(rng, "ATL_detailed_statistics_departures.csv", columns)
    lines += [
        row
        for row in _generate_report(
            rng, "GAP_Detailed_Statistics_Departures.csv", columns
        )
        if row["line_no"] != 8
    ]
    lines += rows.report("NIL_Detailed_Statistics_Departures.csv", [])
    lines += rows.report(
        "BIG_Detailed_Statistics_Departures.csv", ['"' + "x" * 50_000 + '",' * 3 + '"']
    )
    return rng.sample(lines, len(lines))


def _generate_feed_lines(rng: Random) -> list[dict]:
    choice = rng.choice
    lines = [rows.FEED_HEADER, "", '"EventId",short', rows.FEED_HEADER, ","]
    for _ in range(600):
        start = _random_timestamp(rng)
        fields = [
            f"W-{rng.randrange(500, 900)}",
            choice(EVENT_TYPES) or "",
            choice(EVENT_SEVERITIES) or "",
            f"{start:%Y-%m-%d %H:%M:%S}",
            choice(
                [f"{start + timedelta(minutes=30):%Y-%m-%d %H:%M:%S}"] * 15
                + ["2022-1-1 10:00:00", "2022-01-01"]
            ),
            choice(["0.0", "0.25", "-1"]),
            "US/Eastern",
            choice(
                [
                    "KATL",
                    "KATL",
                    "KMIA",
                    "KJFK",
                    "JFK",
                    "KKOA",
                    "KOA",
                    "KK",
                    "K",
                    "katl",
                    "KAKA",
                ]
            ),
            "33.6",
            "-84.4",
            choice(["Town", 'The "Old" Strip', "North, East"]),
            "County",
            "GA",
            "00501",
        ]
        lines.append(_format_csv_line(rng, _maybe_corrupt_fields(rng, fields)))
    line_numbers = rng.sample(range(1, 5000), len(lines))
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in zip(line_numbers, lines, strict=True)
    ]


def _generate_examples(rng: Random) -> list[dict]:
    choice, records = rng.choice, []
    for example_id in rng.sample(range(-100, 100_000), 2001):
        event_type = choice(
            [
                *EVENT_TYPES,
                "it's",
                'say "a", (b)',
                "a\\'b\\",
                "two\r\nlines",
                "\\x41\t\0",
            ]
        )
        severity = {"Hail": "Other", "Precipitation": "UNK"}.get(event_type) or choice(
            EVENT_SEVERITIES[:4] + EVENT_SEVERITIES[6:]
        )
        precip = choice([0.0, 0.0, 1e-5, 0.03, 0.5, 2.25, -0.4])
        is_delayed = (
            rng.random() < 0.2 + 0.4 * (event_type in ("Storm", "Hail")) + 0.1 * precip
        )
        records.append(
            rows.example(
                example_id,
                float(rng.randint(1, 60) if is_delayed else choice([0] * 20 + [-2])),
                origin_airport=choice(AIRPORTS),
                departure_ts=_random_timestamp(rng),
                type=event_type,
                severity=severity,
                precip_in=precip,
            )
        )
    return [
        *records,
        rows.example(
            100_001, 7.0, origin_airport="O'H", departure_ts=datetime(2023, 6, 1)
        ),
    ]


def _generate_stored_models(rng: Random) -> list[dict]:
    return [
        rows.stored_model(
            "current", 2.5, [round(rng.uniform(-3, 12), 6) for _ in range(14)]
        ),
        rows.stored_model("zero", 0.0, [0.0] * 14),
        rows.stored_model("not a number", 1.0, [0.0] * 13 + [math.nan]),
        rows.stored_model("infinite", math.inf, [0.0] * 14),
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    carrier_names = {"AA": "Alpha, Air", "DL": None, "QQ": "Sans Vols"}
    return {
        "departures": _generate_departures(rng),
        "weather_events": _generate_weather_events(rng),
        "report_lines": _generate_report_lines(rng),
        "weather_feed": _generate_feed_lines(rng),
        "saved_examples": _generate_examples(rng),
        "stored_models": _generate_stored_models(rng),
        "carriers": [
            {"carrier_code": code, "carrier_name": name}
            for code, name in carrier_names.items()
        ],
    }
