"""Session settings and the shared working folder.

The settings favour large inputs: adaptive execution re-plans joins and partition counts at run
time, splits skewed join partitions and keeps ANSI casts strict so that malformed text fails
loudly instead of turning into NULL.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Landing folders are named load_date=YYYY-MM-DD; keep that value as text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(app_name: str = "tidemart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the engine settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is always honoured. Only when it is
    unset, a local session gets a private temporary folder; a cluster is refused, since its
    executors would not see a folder of this machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    registered = sc.getCheckpointDir()
    if not registered:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemart-checkpoints-"))
        registered = sc.getCheckpointDir()
    return registered.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root, unique per call unless ``fresh`` is False."""
    path = "/".join([checkpoint_root(spark), "tidemart", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
