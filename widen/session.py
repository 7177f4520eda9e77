"""Session construction and shared working folders."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job in this library is written for: adaptive execution re-plans
# joins from runtime sizes (broadcasting only sides measured below the threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
    # Building wide plans creates thousands of column expressions; recording the
    # Python call site of each one costs more than the jobs themselves on small inputs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "widen",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder); the
    context's checkpoint folder is pointed there when it is not yet set. When
    neither is configured, a local session uses a folder inside its warehouse;
    on a cluster that is an error, as executors may not share the warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        # the context appends a random sub-folder; its parent is the configured root
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's state or output."""
    return f"{checkpoint_root(spark)}/widen/{purpose}/{uuid.uuid4().hex}"


def lasting_state(spark: SparkSession, name: str, base: str, source: str) -> tuple[str, str]:
    """(table, folder) in which a job that keeps ``name`` current over ``base`` finds its earlier runs.

    New files of table ``source`` are new rows, which the job reads next. But once a file that was there
    before is rewritten or gone, what was built from it is no longer right: the job then gets a new
    table and folder and builds its result again from all files.
    """
    job = f"{name}_{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:12]}"
    seen_dir = f"{checkpoint_root(spark)}/widen/lasting/{job}/seen"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{base.rstrip('/')}/{source}.parquet")
             .select("path", F.unix_micros("modificationTime").alias("modified"), "length"))  # reads no contents
    build = None
    if path_exists(spark, seen_dir):
        seen = spark.read.parquet(seen_dir)
        run, build = seen.agg(F.max(F.struct("run", "build")).alias("last")).select("last.run", "last.build").first()
        if not seen.where(F.col("run") == run).join(files, ["path", "modified", "length"], "left_anti").isEmpty():
            build = None
    build = build or uuid.uuid4().hex[:12]
    (files.withColumn("build", F.lit(build)).withColumn("run", F.lit(time.time_ns())).coalesce(1)
     .write.mode("append").parquet(seen_dir))
    return f"{job}_{build}", f"{checkpoint_root(spark)}/widen/lasting/{job}/{build}"


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
