"""Pipeline steps shared by multiple jobs."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from groundstop import storage
from groundstop.errors import BadRecordsError
from groundstop.session import run_concurrently
from groundstop.sources.files import Written, write_parquet
from groundstop.sources.tables import current_version, publish

log = logging.getLogger(__name__)


def quarantine(rows: DataFrame, path: str, what: str, strict: bool = False) -> Written:
    """Write and count invalid ``rows``. In ``strict`` mode, raise after writing if there are any."""
    write_result = write_parquet(rows, path)
    if strict and write_result.count:
        raise BadRecordsError(
            f"Found {write_result.count:,} {what}; they are listed in {path}"
        )
    log.info("Set aside %d %s in %s", write_result.count, what, path)
    return write_result


def run_with_checks[T](
    spark: SparkSession,
    checks: Sequence[Callable[[], object]],
    action: Callable[[], T],
    strict: bool,
) -> T:
    """Run ``action`` concurrently with ``checks``, or in ``strict`` mode only after they have all passed."""
    if not strict:
        return run_concurrently(spark, action, *checks)[0]
    run_concurrently(spark, *checks)
    return action()


def stage(
    spark: SparkSession, path: str, run: Callable[[str], object], *recipe: object
) -> str:
    """Run a restartable stage and return its output directory, skipping ``run`` if the output is up to date.

    ``recipe`` is the cache key and must cover every dependency: options, and input fingerprints or stage directories.
    """
    marker = f"_RECIPE-{hashlib.sha256(json.dumps(recipe).encode()).hexdigest()}"
    version_path = current_version(spark, path)
    if version_path and storage.exists(spark, f"{version_path}/{marker}"):
        log.info("Reusing the finished stage in %s", version_path)
        return version_path
    if version_path:
        log.info(
            "The stage in %s had other inputs or options, so it is run again",
            version_path,
        )
    publish(spark, path, run)
    version_path = current_version(spark, path)
    storage.touch(spark, f"{version_path}/{marker}")
    return version_path
