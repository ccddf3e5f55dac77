"""Session settings the jobs rely on, and access to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC wall-clock times, adaptive execution for
#: runtime join selection and skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and scratch tables."""
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``spark.checkpoint.dir`` the context's checkpoint folder and return it.

    On a cluster the setting must name shared storage.  Only a local-mode session
    without the setting gets a fresh folder of its own under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        import tempfile
        path = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used for small per-request tables that several branches of a plan read: the
    expensive expressions run once, and the optimizer plans the rest of the job
    against a plain scan.  Reliable checkpoints survive the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys: str, tasks: int = 1):
    """Rows dealt by ``keys`` to ``tasks`` tasks, or to as many as shuffles have if that is more.

    For few rows that each take long or grow into many: adaptive execution goes by their
    bytes and would merge them into a task or two, but keeps to a stated number.
    """
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder named after ``name`` under the shared checkpoint folder."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
