"""Distribute the package to Python workers on clusters where it is not installed."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cabcompass.files import Folder
from cabcompass.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, create_scratch_dir(spark, "library"))
    name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.write(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / name).qualified_uri())
    _contexts_with_package.add(spark.sparkContext)
