"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables (stream checkpoints,
ingest tables, exported files) put them under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder so a job
never touches files it did not create in the same run.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings a session should carry for these jobs; ``recommended_conf`` returns
# them so callers can apply them to a builder.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidepool",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Builder for local runs and tests; on a cluster use the platform's session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = recommended_conf()
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the folder set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a local session
    uses a folder beside its warehouse, and a cluster session raises: executors
    would not share a machine's own folder.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_tidepool_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get()


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
