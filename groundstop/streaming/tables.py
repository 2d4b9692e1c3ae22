"""Partitioned tables for streaming jobs, with an update cost that scales with the batch rather than the table.

These jobs accept arbitrarily late data, so a watermark cannot be used to evict state. To avoid an unbounded state
store, they persist rows in Parquet, partitioned by week, and each batch overwrites only the affected partitions.
These are ordinary partitioned tables (see ``sources.tables``): any job can read the current rows from the path.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop import storage
from groundstop.functions.numbers import floor_div
from groundstop.functions.times import add_minutes
from groundstop.sources.files import read_parquet
from groundstop.sources.tables import SUCCESS_MARKER


def epoch_week(time: str, offset_min: int = 0) -> Column:
    """Return the week number since the Unix epoch of column ``time`` plus ``offset_min`` minutes. Null maps to 0."""
    return F.coalesce(
        floor_div(F.unix_date(add_minutes(F.col(time), offset_min).cast("date")), 7),
        F.lit(0),
    )


def weeks_near(rows: DataFrame, time: str, reach_min: int = 0) -> set[int]:
    """Return the weeks within ``reach_min`` minutes of any row's ``time``. ``reach_min`` must be less than a week."""
    nearby_weeks = F.explode(
        F.array(epoch_week(time, -reach_min), epoch_week(time, reach_min))
    )
    return {week for (week,) in rows.select(nearby_weeks).distinct().collect()}


@dataclass(frozen=True)
class WeeklyPartitionedTable:
    """A table partitioned by the week of column ``time``.

    Partition versions are named by batch ID. Each batch reads the snapshot that precedes it and skips partitions
    it has already committed, so replaying a batch after a crash is idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time: str

    def read(
        self, weeks: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest version of ``weeks`` (default: all), optionally as of just before batch ID ``before``."""
        latest_paths = {
            week: version_path
            for week, batch_id, version_path in self._versions()
            if (weeks is None or week in weeks)
            and (before is None or batch_id < before)
        }
        return read_parquet(self.spark, list(latest_paths.values()), self.schema)

    def replace(self, batch_id: int, weeks: Collection[int], rows: DataFrame) -> None:
        """Overwrite the partitions for ``weeks`` with ``rows`` in a single write. Rows in other weeks are ignored."""
        versions = self._versions()
        pending_weeks = set(weeks) - {
            week
            for week, version_batch_id, _ in versions
            if version_batch_id == batch_id
        }
        if not pending_weeks:
            return
        # A unique suffix isolates this attempt from partial output left by a failed one.
        version = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        output_df = rows.select(
            *self.schema.names,
            epoch_week(self.time).alias("week"),
            F.lit(version).alias("version"),
        )
        writer = (
            output_df.where(F.col("week").isin(pending_weeks))
            .hint("rebalance", "week")
            .write.mode("append")
        )
        writer.partitionBy("week", "version").parquet(self.path)

        written_dirs = storage.find(self.spark, self.path, f"week=*/version={version}")
        for week in sorted(pending_weeks):
            version_dir = f"week={week}/version={version}"
            if version_dir in written_dirs:
                storage.touch(self.spark, f"{self.path}/{version_dir}/{SUCCESS_MARKER}")
            elif any(week == existing_week for existing_week, _, _ in versions):
                self.read(weeks=[]).write.parquet(f"{self.path}/{version_dir}")
                storage.touch(self.spark, f"{self.path}/{version_dir}/{SUCCESS_MARKER}")

    def append(self, batch_id: int, rows: DataFrame) -> set[int]:
        """Append a batch's materialized ``rows`` and return the affected weeks."""
        weeks = weeks_near(rows, self.time)
        self.replace(
            batch_id,
            weeks,
            self.read(weeks, before=batch_id).unionByName(
                rows.select(self.schema.names)
            ),
        )
        return weeks

    def _versions(self) -> list[tuple[int, int, str]]:
        """Return (week, batch ID, path) for every committed version, oldest first within each week."""
        markers = (
            marker.split("/")
            for marker in storage.find(
                self.spark, self.path, f"week=*/version=*/{SUCCESS_MARKER}"
            )
        )
        return [
            (
                int(week.removeprefix("week=")),
                int(version[len("version=") :][:9]),
                f"{self.path}/{week}/{version}",
            )
            for week, version, _ in markers
        ]
