"""Where jobs put the files they write, and how they read their inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or result tables put them below this folder so
    that every executor can read them and a lost executor loses nothing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vecframe/{name}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once to the shared folder and read from there.

    Cuts the lineage: later steps neither recompute the input nor depend on the
    executors that computed it.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_parallel(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks before heavy scoring.

    Large inputs already arrive in many file splits and are returned untouched;
    a table stored as one big row group would otherwise be scored by one task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if _planned_partitions(df) >= want:
        return df
    return df.repartition(want)


def _planned_partitions(df: DataFrame) -> int:
    """Partition count of a plan without running shuffles.

    A plan with a shuffle is left as the shuffle lays it out (its width is set
    by the shuffle partition count and adaptive execution), so it reports the
    parallelism it will get; only for a plain scan is the RDD asked, which
    just lists the file splits. (Asking the RDD of a plan with shuffles would
    run those shuffles first.)
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "Exchange" in plan:
        return df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions()


def input_fingerprint(df: DataFrame) -> str:
    """A digest of the files a DataFrame reads: path, length and modification time of each.

    Equal fingerprints mean the same input bytes, so tables derived from the
    input (an index, say) can be reused instead of rebuilt.
    """
    import hashlib

    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:20]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())
