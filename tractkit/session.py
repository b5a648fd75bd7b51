"""Session helpers: configuration the jobs rely on and a reliable checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CHECKPOINT_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tractkit") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must be present: it names a folder every executor can
    reach. Only a local-mode session without the setting gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_CHECKPOINT_DIRS:
        _LOCAL_CHECKPOINT_DIRS[key] = tempfile.mkdtemp(prefix="tractkit-ckpt-")
    sc.setCheckpointDir(_LOCAL_CHECKPOINT_DIRS[key])
    return sc.getCheckpointDir() or _LOCAL_CHECKPOINT_DIRS[key]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with short lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_columns(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Like a checkpoint it cuts lineage, but later reads load only the columns they need. Meant for wide tables.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
