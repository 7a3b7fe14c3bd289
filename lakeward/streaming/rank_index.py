"""All values that a stream has had, per key, stored so that the ranks around the middle are
found without reading the rest.

Each batch writes a run: its values ``(_k, v, n)`` with how often they came, sorted, in files of
``range_rows`` rows at most.  The rows of one key in one file are a range, and a small table has
every range's lowest and highest value and its count.  Every fourth run takes in the three before
it, every sixteenth those of the last sixteen batches, and so on.  So a value is written again
only as often as the number of batches grows fourfold, and after a thousand batches there
are fifteen runs at most.

A batch that adds ``b`` values to ``h`` earlier ones needs few ranks of these
(:mod:`lakeward.operators.median`).  The ranges' counts tell which ranges can hold them, and only
the files of those are opened; of all others the count is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.workspace import Scratch, remove_folder

#: So many runs of one size become one.
FAN = 4
#: Rows of a file, and so of a range, at most.
RANGE_ROWS = 1 << 16

_VALUES = "_k string, v long, n long"
_RANGES = "_k string, low long, high long, n long, run long, file string"


def batches_in_run(batch_id: int) -> int:
    """How many batches, up to ``batch_id``, are in the run that this batch writes."""
    span = 1
    while (batch_id + 1) % (span * FAN) == 0:
        span *= FAN
    return span


def runs_before(batch_id: int) -> list[int]:
    """The runs, named by their last batch, that together hold all batches before ``batch_id``."""
    runs = []
    while batch_id > 0:
        runs.append(batch_id - 1)
        batch_id -= batches_in_run(batch_id - 1)
    return runs


class RankIndex:
    """The index in ``folder``, on shared storage.

    Batches are added in order, from 0 on.  A batch that is added again replaces its run, and
    the runs that it takes in stay until the next batch is there, so a replay finds what the
    first attempt found.  Runs that this object wrote and no batch needs any more are removed.
    """

    def __init__(self, spark: SparkSession, folder: str, range_rows: int = RANGE_ROWS):
        self._spark, self._folder, self._range_rows = spark, folder, range_rows
        self._written: set[int] = set()

    def add(self, values: DataFrame, batch_id: int) -> None:
        """Store the ``values`` ``(_k, v, n)`` of a batch."""
        earlier = runs_before(batch_id)
        taken_in = [run for run in earlier if run > batch_id - batches_in_run(batch_id)]
        if taken_in:
            stored = self._spark.read.schema(_VALUES).parquet(*[self._path("values", run) for run in taken_in])
            values = values.unionByName(stored).groupBy("_k", "v").agg(F.sum("n").alias("n"))
        ordered = values.select("_k", "v", "n").repartitionByRange("_k", "v").sortWithinPartitions("_k", "v")
        path = self._path("values", batch_id)
        ordered.write.mode("overwrite").option("maxRecordsPerFile", self._range_rows).parquet(path)
        written = self._spark.read.schema(_VALUES).parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
        ranges = written.groupBy("_k", "file").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("n"))
        ranges.withColumn("run", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(self._path("ranges", batch_id))
        for run in self._written.difference(earlier, [batch_id]):
            remove_folder(self._spark, self._path("values", run))
            remove_folder(self._spark, self._path("ranges", run))
        self._written = self._written.intersection(earlier) | {batch_id}

    def around_middle(self, added: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        """``(_k, v, n)``: the values before ``batch_id`` of the keys in ``added`` (``_k``, and ``b``, how
        many values the batch adds), exact at every rank that the batch's medians can reach.

        Values of ranges below those ranks all count as one value that is not above them, and
        values of ranges beyond them as one that is not below, which leaves the medians the same.
        """
        placed = scratch.write("ranges", self._placed(added, batch_id))
        rest = placed.where("instead IS NOT NULL").select("_k", F.col("instead").alias("v"), "n")
        reached = placed.where("instead IS NULL").select("_k", "run", "file")
        # only names of files that hold a reached range come to the driver
        files = [f"{self._path('values', r.run)}/{r.file}" for r in reached.select("run", "file").distinct().toLocalIterator()]
        if files:
            opened = self._spark.read.schema(_VALUES).parquet(*files).withColumn("file", F.col("_metadata.file_name"))
            rest = rest.unionByName(opened.join(reached, ["_k", "file"], "left_semi").select("_k", "v", "n"))
        return rest.groupBy("_k", "v").agg(F.sum("n").alias("n"))

    def _placed(self, added: DataFrame, batch_id: int) -> DataFrame:
        """The ranges of the keys in ``added``, with the value that stands ``instead`` of a range's
        own values, or null where its values can be needed."""
        runs = runs_before(batch_id)
        ranges = self._spark.createDataFrame([], _RANGES)
        if runs:
            ranges = self._spark.read.schema(_RANGES).parquet(*[self._path("ranges", run) for run in runs])
        # ranges of different runs overlap, so a value's rank is known only between two bounds:
        # the ranges that ended before it, and those that have begun up to it
        ends = ranges.join(added, "_k").withColumn("is_end", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
            "at", F.when(F.col("is_end"), F.col("high")).otherwise(F.col("low")))
        key = Window.partitionBy("_k")
        onward = key.orderBy("at", "is_end")
        begun, ended = F.when(~F.col("is_end"), F.col("n")).otherwise(0), F.when(F.col("is_end"), F.col("n")).otherwise(0)
        counted = ends.select("*", F.sum(begun).over(onward).alias("begun"), F.sum(ended).over(onward).alias("ended"),
                              F.sum(begun).over(key).alias("h"))
        below = F.expr("CASE WHEN is_end AND begun < greatest(1, (h + b + 1) div 2 - b) THEN at END")
        above = F.expr("CASE WHEN NOT is_end AND ended >= least(h, (h + b) div 2 + 1) THEN at END")
        bounded = counted.select("*", F.max(below).over(key).alias("below"), F.min(above).over(key).alias("above"))
        instead = F.expr("CASE WHEN high <= below THEN below WHEN low >= above THEN above END")
        return bounded.where("NOT is_end").select("_k", "n", "run", "file", instead.alias("instead"))

    def _path(self, table: str, run: int) -> str:
        return f"{self._folder}/{table}/upto={run}"
