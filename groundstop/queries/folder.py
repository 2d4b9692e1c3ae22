"""Locate and read the input tables for queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from groundstop import storage
from groundstop.models.linear import LinearModel
from groundstop.models.scoring import find_model
from groundstop.sources import archives
from groundstop.sources.reports import read_report_lines
from groundstop.sources.weather_feed import read_feed_lines


@dataclass(frozen=True)
class Tables:
    """The input tables in a folder, each exposed as a property of the same name.

    Tables are read from ``NAME.parquet``, a Parquet file or directory. The fallback is ``NAME``, which can be
    any input the jobs support, such as a directory of downloaded reports or a table maintained by a job.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        parquet_path = f"{self.folder}/{name}.parquet"
        return (
            parquet_path
            if storage.exists(self.spark, parquet_path)
            else f"{self.folder}/{name}"
        )

    def paths(self, *names: str) -> list[str]:
        return [self.path(name) for name in names]

    @property
    def departures(self) -> DataFrame:
        return archives.read_departures(self.spark, self.path("departures"))

    @property
    def weather_events(self) -> DataFrame:
        return archives.read_weather_events(self.spark, self.path("weather_events"))

    @property
    def report_lines(self) -> DataFrame:
        return read_report_lines(self.spark, self.path("report_lines"))

    @property
    def weather_feed(self) -> DataFrame:
        return read_feed_lines(self.spark, self.path("weather_feed"))

    @property
    def saved_examples(self) -> DataFrame:
        return archives.read_examples(self.spark, self.path("saved_examples"))

    @property
    def stored_models(self) -> DataFrame:
        return archives.read_stored_models(self.spark, self.path("stored_models"))

    @property
    def carriers(self) -> DataFrame:
        return archives.read_carriers(self.spark, self.path("carriers"))

    def current_model(self) -> LinearModel | None:
        return find_model(self.stored_models)

    def run[T](self, job: Callable[..., T], *input_names: str, **options) -> T:
        """Run ``job`` with the paths of the named inputs, followed by a scratch output path."""
        return job(
            self.spark,
            *self.paths(*input_names),
            storage.scratch_path(self.spark, job.__name__),
            **options,
        )
