"""Session helpers: where durable intermediate data goes.

Jobs that checkpoint, stage output or keep streaming state write under the
folder the cluster names in ``spark.checkpoint.dir`` - a shared file
system visible to every executor - never under a machine-local temporary
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when unset.

    A local-mode session without one gets a fresh folder on its own disk;
    a cluster session must name a shared folder.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: its own disk is the shared file system.
        import tempfile

        local = tempfile.mkdtemp(prefix="linemill-checkpoints-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raise when the session names none."""
    path = checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "this operation needs a shared folder: set spark.checkpoint.dir "
            "on the session (or SparkContext.setCheckpointDir)")
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/linemill-{purpose}-{uuid.uuid4().hex}"


# Settings these jobs are designed for.  Adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed join
# partitions; the RocksDB state store keeps large streaming state
# (running word counts) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.exchange.reuse": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(builder):
    """Add ``RECOMMENDED_CONF`` to a ``SparkSession.Builder`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``linemill`` importable by Python workers (once per SparkContext).

    Operators that run Arrow/pandas functions on executors pickle
    references to this package, so workers must be able to import it.
    The installed package is zipped into a fresh folder under the
    session's checkpoint folder and registered with
    ``SparkContext.addPyFile``, which hands it to every executor - the
    same as submitting with ``--py-files``.  A cluster session without a
    shared folder is left alone (ship the package with ``--py-files``).
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    if checkpoint_dir(spark) is None:
        # A cluster session without a shared folder: the package is
        # expected to arrive with ``--py-files`` as usual.
        _SHIPPED.add(ident)
        return
    target = new_work_dir(spark, "package") + "/linemill.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(ident)
