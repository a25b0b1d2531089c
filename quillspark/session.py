"""Session helpers: a configured SparkSession, the shared work folder and package shipping."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins at run time, splits skewed join
# partitions (one essay may hold a large share of all passages) and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (request ids already answered) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quillspark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh private folder, as in tests; a cluster session must name one.
    """
    root = _checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="quillspark-")
    spark.sparkContext.setCheckpointDir(root)
    return _checkpoint_root(spark) or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


SLICE_ROWS = 256


def by_slices(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply ``work`` to a few rows at a time, so that Python objects never exist for a whole Arrow batch."""
    return pa.concat_arrays([work(*(c.slice(at, SLICE_ROWS) for c in columns)) for at in range(0, max(1, len(columns[0])), SLICE_ROWS)])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per SparkContext)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quillspark-pkg-"), "quillspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for fname in files:
                if fname.endswith(".py"):
                    full = os.path.join(folder, fname)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
