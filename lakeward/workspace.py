"""Where jobs put what they write: lineage cuts, sink folders and stream checkpoints.

Everything lands under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the directory given to ``SparkContext.setCheckpointDir``).  On a cluster that folder
is shared storage, so executors and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_FOLDER = "lakeward-output"
#: Whether a query's shuffle files go when it ends, not only when the driver next collects garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, without a trailing slash.

    Raises when the session names none: jobs must not fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/{_OUTPUT_FOLDER}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and return a
    DataFrame that reads it.

    Used by iterative jobs (searches, traversals) whose plans would otherwise grow with
    every round, and before reusing a result whose recomputation is not free.  Writing a
    table computes ``df`` once (``DataFrame.checkpoint`` would compute it a second time
    unless cached) and survives the loss of executors, since the files sit on shared
    storage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{_OUTPUT_FOLDER}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has written itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class Scratch:
    """Tables that one run of a job writes under the shared folder and reads again.

    ``write`` computes a DataFrame once and returns one that reads the stored rows; its shuffle
    files go as soon as the table is there, so a job of many steps has those of one step on disk.
    ``discard`` removes tables that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = new_output_dir(spark, job)
        self._tables: dict[str, str] = {}
        self._written = 0

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._root}/{self._written}-{name}"
        before = self._spark.conf.get(_SHUFFLE_CLEANUP, None)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self._spark.conf.unset(_SHUFFLE_CLEANUP)
            else:
                self._spark.conf.set(_SHUFFLE_CLEANUP, before)
        self._tables[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def folder(self, name: str) -> str:
        """A folder of this run for files that are no table."""
        return f"{self._root}/{name}"

    def discard(self, *names: str) -> None:
        for name in names:
            remove_folder(self._spark, self._tables.pop(name))

    def clear(self) -> None:
        """Remove all tables of this run."""
        self._tables.clear()
        remove_folder(self._spark, self._root)
