"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs rely on: wall-clock times in UTC, ANSI casts that
# raise on bad values, and adaptive execution for join choice, skew and coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # streaming de-duplication keeps every distinct row seen; keep that state on
    # local disk in RocksDB rather than on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Compressed shuffle data that one task reads. The tables' rows are narrow and take up to 30 times that in memory.
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_A_TASK = "16m"
#: Compressed table data that one task reads, for the same reason.
SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
SCAN_A_TASK = "16m"
#: Parts that a shuffle is dealt into before adaptive execution merges the small ones.
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str = "local[*]", app_name: str = "ledgerstack",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def bound_task_memory(spark: SparkSession) -> None:
    """Bound what one task reads of a shuffle and of the tables, unless the session names its own sizes."""
    for size, a_task in ((SHUFFLE_SIZE, SHUFFLE_A_TASK), (SCAN_SIZE, SCAN_A_TASK)):
        if spark.conf.get(size, None) is None:
            spark.conf.set(size, a_task)


def deal_shuffles(spark: SparkSession, parts: int) -> None:
    """Deal every later shuffle into at least so many parts, so that they don't grow with the tables."""
    if int(spark.conf.get(SHUFFLE_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")) < parts:
        spark.conf.set(SHUFFLE_PARTS, str(parts))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by ``spark.checkpoint.dir``.

    Jobs that need to cut lineage or keep intermediate tables write there, never
    to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def application_id(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "app")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone under the shared folder; nothing is created yet."""
    return f"{shared_folder(spark)}/scratch/{name}-{uuid.uuid4().hex}"


class Interim:
    """Tables stored for the steps in a ``with`` block only; its end deletes the folders that it wrote."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def __enter__(self) -> Interim:
        return self

    def folder(self, name: str) -> str:
        """A new path that is deleted at the end."""
        self._folders.append(new_folder(self._spark, name))
        return self._folders[-1]

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and read it back; not to be read after the block."""
        folder = self.folder(name)
        df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, never the work before it.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
