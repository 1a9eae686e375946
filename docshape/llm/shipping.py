"""This package for Python workers that don't have it installed."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import docshape

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the session's executors through Spark, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(docshape.__file__).parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/docshape", "zip", root.parent, root.name))
        _shipped.add(context.applicationId)
