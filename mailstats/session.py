"""Session settings and shared storage for lineage cuts and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Streaming state (one small row per message identity in the feed jobs) lives
# in RocksDB on local disk with checkpointed changes, not in executor heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Message files are small (at most 100 kB).  The default open cost of 4 MB
# would put about 32 of them in a 128 MB read partition; counting 256 kB per
# file lets one task read a few hundred files of a directory scan.
SMALL_FILE_OPEN_COST = 256 * 1024

LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mailstats") -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE with partition
    coalescing and skew splitting, UTC timestamps, RocksDB streaming state,
    no web UI.  Clusters
    should size ``spark.sql.shuffle.partitions`` to the data (about one
    partition per 128-256 MB of shuffle) and keep AQE on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        # In local mode the driver JVM runs every task; Spark's 1 GB default
        # heap makes long runs spend their time in garbage collection.
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    return (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.files.openCostInBytes", str(SMALL_FILE_OPEN_COST))
        # Iterative jobs checkpoint every round; let Spark delete the files
        # of checkpoints that nothing references any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir`` or
    the context.  On a local master with none set, a fresh folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running iterative or "
                "restartable jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="mailstats-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output beside the checkpoints."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "runs", f"{name}-{uuid.uuid4().hex}")


# Rows travel to Python workers and back in batches of about so many bytes.
# Spark's default of 64 MB, held several times by a task, would take most of the
# memory that an executor has beside its heap.
ARROW_BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers, as
    ``spark-submit --py-files`` would: zip it once per application and add
    it with ``addPyFile``.  Needed only by jobs that run Python functions
    on executors (archive unpacking, the stateful feed operators).  Bounds
    their batches too, unless the session sets another size."""
    sc = spark.sparkContext
    app = sc.applicationId
    if sc.getConf().get(_BATCH_SETTING) is None:
        spark.conf.set(_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="mailstats-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "mailstats"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder, for plans that read one result in several
    branches.  Survives executor loss, unlike a local checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
