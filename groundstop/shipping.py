"""Distribute this package to executors so that Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from groundstop import storage

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "groundstop-modules.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    This is a no-op if the package was already submitted as an archive with ``--py-files``.
    """
    with _ship_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            path = storage.scratch_path(spark, _ARCHIVE_NAME, scoped=False)
            storage.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(storage.qualify_path(spark, path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
