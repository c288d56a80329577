"""Session-level helpers: where to cut lineage and where jobs write their output.

Jobs never invent machine-local folders on a cluster. Iterative jobs checkpoint
into the shared folder named by ``spark.checkpoint.dir``; jobs that publish files
write below ``spark.tessera.outputDir`` (or, when that is unset, below the
checkpoint folder).  Only a local-mode session without a configured folder
gets a fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tessera.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it when needed.

    Order: the SparkContext's checkpoint folder, then ``spark.checkpoint.dir``;
    a local session with neither gets a fresh temporary folder.  A cluster
    session with neither raises, since a machine-local folder would lose the
    checkpoints of a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write published tables, files and models."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tessera-output"


def output_path(spark: SparkSession, name: str) -> str:
    """Stable output folder for a named job; reruns replace its content."""
    return f"{output_root(spark)}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera-scratch/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table below the checkpoint folder, so that later steps read them instead of computing them again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: dict[tuple[str, str], str] = {}
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession, package: ModuleType) -> str:
    """Make a top-level package importable by the executors' Python workers.

    Functions run by ``mapInPandas`` or a pandas UDF refer to module-level
    helpers, which the workers import by name.  The package is zipped once per
    Spark application and added with ``addPyFile``, the programmatic form of
    ``--py-files``; a deployment that already ships it loses nothing.  The zip
    only has to exist on the driver: Spark serves it to every executor.  Threads
    that start jobs at the same time share one zip, as Spark refuses a second
    file of the same name.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    with _SHIPPING:
        if key not in _SHIPPED:
            target = _zipped(package)
            sc.addPyFile(target)
            _SHIPPED[key] = target
        return _SHIPPED[key]


def _zipped(package: ModuleType) -> str:
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target
