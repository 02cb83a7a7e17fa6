"""Distribution of this package to executors so that tasks can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ledgermill.storage.files import create_file, join_path
from ledgermill.storage.scratch import new_scratch_path

_PACKAGE_ARCHIVE = "ledgermill-package.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    with _SHIPPING_LOCK:
        if any(
            path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        path = join_path(new_scratch_path(spark), _PACKAGE_ARCHIVE)
        create_file(spark, path, [archive.getvalue()])
        spark.sparkContext.addPyFile(path)
