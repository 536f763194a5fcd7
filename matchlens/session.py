"""Session construction with the settings the jobs assume."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "matchlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no UI.

    On a cluster, leave ``master`` to the launcher and size
    ``shuffle_partitions`` so each shuffle partition holds roughly
    100-200 MB (about total shuffled bytes / 150 MB); adaptive execution
    coalesces small ones and splits skewed join partitions at run time.
    Scans split files into ``spark.sql.files.maxPartitionBytes`` pieces
    (128 MB by default), and ``spark.checkpoint.dir`` must name a folder
    shared by all executors: iterative jobs checkpoint there and writing
    jobs put their output there.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python on executors (ordered runs, fetching, the
    stateful streams) send functions that refer to this package by name.
    When it is not installed on the executors, the package is zipped once
    per application and added with ``addPyFile``, the same as ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="matchlens-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(out, "matchlens"), "zip", root_dir=os.path.dirname(package_dir), base_dir="matchlens"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
