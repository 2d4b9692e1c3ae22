"""Incremental updates to a saved dataset from late-arriving and revised weather events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.operators.latest import latest_per_key
from groundstop.plans import matching
from groundstop.plans.departures import labelled
from groundstop.plans.matching import (
    DEPARTURE_FIELDS,
    EVENT_FIELDS,
    select_match_columns,
)


def get_latest_updates(feed_records: DataFrame) -> DataFrame:
    """Return the latest record for each event id, limited to the columns used for matching.

    Line numbers are offset so that the updates sort after all archived rows.
    """
    latest = latest_per_key(select_match_columns(feed_records), ["event_id"], "line_no")
    return latest.withColumn("line_no", F.try_add("line_no", F.lit(2**62)))


def _union_with_updates(events: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    existing = select_match_columns(events).join(
        updates.select("event_id"), "event_id", how
    )
    return existing.unionByName(updates.select(existing.columns))


def revised(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``events`` by event id."""
    return _union_with_updates(events, updates, "left_anti")


def get_old_and_new_events(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the union of ``updates`` and the existing rows that they replace."""
    return _union_with_updates(events, updates, "left_semi")


def compute_match_changes(
    saved: DataFrame,
    departures: DataFrame,
    events: DataFrame,
    changed_events: DataFrame,
) -> DataFrame:
    """Diff the ``saved`` dataset against the matches for the current ``events``.

    Only departures near one of the ``changed_events`` can differ, so only those are rematched. Each row
    holds the new example, the ``old_event_id`` and the ``change`` type: added, removed or changed.
    """
    flights = labelled(departures)
    affected = matching.attach(
        flights, matching.nearest_starts(changed_events), "start", how="inner"
    )
    rematched = matching.attach(affected, matching.nearest_events(events), like=flights)
    old_matches = saved.select(
        "departure_id", F.struct(*EVENT_FIELDS).alias("old")
    ).hint("merge")
    joined = rematched.join(old_matches, "departure_id", "left")
    is_unchanged = " AND ".join(
        f"old.{field} <=> event.{field}" for field in EVENT_FIELDS
    )
    return joined.where(f"NOT ({is_unchanged})").selectExpr(
        "departure_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN event IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.event_id AS old_event_id",
        *matching.weather_columns(),
        *DEPARTURE_FIELDS,
    )


def apply_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``compute_match_changes`` to the ``saved`` dataset."""
    unchanged = saved.join(changes.select("departure_id"), "departure_id", "left_anti")
    return unchanged.unionByName(
        changes.where("change != 'removed'").select(*saved.columns)
    )
