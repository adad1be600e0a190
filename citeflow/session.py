"""Session helpers: building a session for local runs and finding the shared
work folder used to cut lineage and stage intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the plans in this package.  Adaptive execution
# coalesces small shuffle partitions, converts joins to broadcast joins when
# the runtime size of one side is proven small, and splits skewed join
# partitions (one plate can hold a tenth of all citations).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state (one entry per citation) lives off-heap and spills to
    # local disk; checkpoints upload only changed files.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", app: str = "citeflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def job_session(app: str = "citeflow") -> SparkSession:
    """The session for a command line job, on the master that ``spark-submit``, the
    environment or Spark's own defaults name.  Settings given there win over
    the recommended ones."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    given = dict(spark.sparkContext.getConf().getAll())
    for name, value in RECOMMENDED_CONF.items():
        if name not in given:
            spark.conf.set(name, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder).  On a
    cluster that setting must be a shared file system; only a local-mode
    session without one gets a fresh folder of its own, as tests do.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running citeflow jobs")
    path = tempfile.mkdtemp(prefix="citeflow-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back.

    This cuts the lineage (a lost executor rereads files instead of repeating
    the work), fixes values that depend on row order, and gives later joins a
    plain shuffle on that side, which adaptive execution can split when one
    key is very frequent.  The table goes when the application ends.
    """
    return stage_at(spark, df, fresh_path(spark, label))


def stage_at(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    files, place = file_system(spark, path)
    files.deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Removes a table that this run wrote under ``fresh_path``."""
    files, place = file_system(spark, path)
    files.delete(place, True)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as one of its own."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place
