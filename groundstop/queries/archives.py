"""Queries that ingest raw downloads and maintain and export the archive tables."""

from pyspark.sql import DataFrame, SparkSession

from groundstop.jobs import maintain, prepare
from groundstop.plans import departures
from groundstop.queries.folder import Tables
from groundstop.storage import scratch_path


def ingest_departure_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the downloaded airport reports into one departures table, deriving the origin from each file name."""
    return Tables(spark, folder).run(prepare.ingest_reports, "report_lines")


def clean_weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw weather feed, strip the K from its airport codes and write the cleaned events."""
    return Tables(spark, folder).run(prepare.clean_weather, "weather_feed")


def split_weather_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weather archive with the start and end timestamps split into date and time columns."""
    return Tables(spark, folder).run(prepare.split_weather, "weather_events")


def dedupe_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate departures repeated or revised by overlapping downloads, keeping the latest row per flight."""
    return Tables(spark, folder).run(maintain.dedupe_departures, "departures")


def upsert_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the downloaded reports into the departures archive, updating existing flights and inserting new ones."""
    tables = Tables(spark, folder)
    merged_df = tables.run(
        maintain.upsert_departures, "report_lines", archive=tables.path("departures")
    )
    return merged_df.drop("departure_id")


def upsert_weather_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw weather feed into the weather archive, keyed on event ID."""
    tables = Tables(spark, folder)
    return tables.run(
        maintain.upsert_weather, "weather_feed", archive=tables.path("weather_events")
    )


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station dimension table, with time zone and location, from the denormalized weather archive."""
    return Tables(spark, folder).run(maintain.list_stations, "weather_events")


def index_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive zero-based indexes to all departures, in archive order and in chronological order."""
    return departures.with_row_indexes(Tables(spark, folder).departures)


def key_value_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved examples as a key-value CSV and read it back into typed columns."""
    return Tables(spark, folder).run(prepare.export_pairs, "saved_examples")


def sequence_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved examples as a Hadoop SequenceFile for RDD jobs, then import it as Parquet."""
    output_dir = scratch_path(spark, "exchange")
    prepare.export_pairs(
        spark,
        Tables(spark, folder).path("saved_examples"),
        f"{output_dir}/pairs",
        sequence_file=True,
    )
    return prepare.import_pairs(
        spark, f"{output_dir}/pairs", f"{output_dir}/imported"
    ).drop("example_id")
