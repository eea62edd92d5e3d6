"""Session helpers: building a session for command-line use, and shared folders.

Jobs never invent machine-local scratch space.  Lineage cuts and streaming
checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``; stored tables live under ``spark.coursepulse.store.dir``
or, if unset, in a folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_DIR_KEY = "spark.coursepulse.store.dir"


def build_session(master: str | None = None, app_name: str = "coursepulse", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return d.rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Root folder of stored tables: ``spark.coursepulse.store.dir`` or ``<spark.checkpoint.dir>/coursepulse-store``."""
    d = spark.conf.get(STORE_DIR_KEY, None)
    if d:
        return d.rstrip("/")
    return f"{checkpoint_dir(spark)}/coursepulse-store"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it with its lineage cut.

    For results that several later passes read (iterative model fitting,
    several sweeps over one feature table): each pass then reads the
    written rows instead of recomputing them from the click log.  The copy
    is a reliable checkpoint, so it survives lost executors.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)
