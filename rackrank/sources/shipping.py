"""Distribute this package to the executors so that it does not have to be installed on them."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import rackrank
from rackrank.sources.files import HadoopPath
from rackrank.sources.scratch import new_scratch_folder

PACKAGE_ARCHIVE = "rackrank-tasks.zip"

_ship_package_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it with `addPyFile`. Later calls in the same application are no-ops."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if any(path.endswith(PACKAGE_ARCHIVE) for path in sc.listFiles):
            return
        package_dir = Path(rackrank.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_path = (
            HadoopPath(spark, new_scratch_folder(spark, "code")) / PACKAGE_ARCHIVE
        )
        archive_path.create_bytes(buffer.getvalue())
        sc.addPyFile(str(archive_path))
