"""Session helpers: the settings the jobs rely on and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job assumes. UTC makes load times and business dates
#: independent of the machine; adaptive execution re-plans joins at run time
#: and splits skewed partitions (one company can hold a tenth of all rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Write option that keeps each variant as one value. Spark otherwise looks for
#: common fields in the variants of every new file and gives each a column of
#: its own, which costs as much as parsing the documents. Rows are the same.
WHOLE_VARIANTS = {"spark.sql.variant.inferShreddingSchema": "false"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "registerlake",
                  local_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    In local mode the driver is also the only executor, so it gets
    ``local_memory`` of heap; on a cluster memory is set by the deployment.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as it is; a cluster session without it is refused, because a folder on
    the driver's disk is not visible to executors and is lost with the
    driver. Only a local session without the setting gets a fresh local
    folder for this process.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir() or ""
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="registerlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current
