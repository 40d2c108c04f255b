"""Distribute the library so Python workers can import it on executors where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from orderloom.storage.files import create_file, make_folder
from orderloom.storage.scratch import new_scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "orderloom-workers.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to all current and future executors, once per application."""
    with _shipping_lock:
        if not _is_shipped(spark.sparkContext):
            folder = make_folder(
                spark, new_scratch_path(spark, "library", lasting=True)
            )
            archive_path = f"{folder}/{_ARCHIVE}"
            create_file(spark, archive_path, _zip_source())
            spark.sparkContext.addPyFile(archive_path)


def _is_shipped(sc: SparkContext) -> bool:
    imported_from_archive = not _PACKAGE.is_dir()
    return imported_from_archive or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    )


def _zip_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in sorted(_PACKAGE.rglob("*.py")):
            archive.write(path, path.relative_to(_PACKAGE.parent))
    return buffer.getvalue()
