"""Lookups on a stream that also carries changes to the records.

A request gets the record as it was when the request was made.  Each micro-batch counts the changes
of a key with window functions, in parts of its positions, so that a key with very many rows is not
one task's work.  What the changes of each key last set lies in a log of changes beside the stream's
checkpoint; the records that nobody changed stay in their table and are joined in.

Answers and log are written per batch id with overwrite, so a batch replayed after a failure
replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.streaming.rank_index import batches_in_run, runs_before
from lakeward.streaming.sinks import trigger_of
from lakeward.workspace import remove_folder

#: The positions of a batch are cut into so many parts.
PARTS = 32

_CHANGES = "key string, batch long, n long, change string"


class ChangeLog:
    """The changes of all batches: per key how many there were (``n``) and the last one, as JSON.

    Each batch writes a run, and takes earlier runs in as :mod:`lakeward.streaming.rank_index` does,
    so few runs hold any number of batches.  Runs that this object wrote and no batch needs any
    more are removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._written: set[int] = set()

    def before(self, batch_id: int) -> DataFrame | None:
        """``(key, batch, n, change)`` of the batches before ``batch_id``, a key once for each run."""
        return self._read(runs_before(batch_id))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store the ``changes`` ``(key, part, n, change)`` of a batch, the last of a key in its highest part."""
        earlier = runs_before(batch_id)
        rows = changes.select("key", F.lit(batch_id).cast("long").alias("batch"), "part", "n", "change")
        taken_in = self._read([run for run in earlier if run > batch_id - batches_in_run(batch_id)])
        if taken_in is not None:
            rows = rows.unionByName(taken_in.withColumn("part", F.lit(0)))
        last = F.max(F.struct("batch", "part", "change")).alias("last")
        rows.groupBy("key").agg(last, F.sum("n").alias("n")).select("key", "last.batch", "n", "last.change").write.mode(
            "overwrite").parquet(self._path(batch_id))
        for run in self._written.difference(earlier, [batch_id]):
            remove_folder(self._spark, self._path(run))
        self._written = self._written.intersection(earlier) | {batch_id}

    def _read(self, runs: list[int]) -> DataFrame | None:
        return self._spark.read.schema(_CHANGES).parquet(*map(self._path, runs)) if runs else None

    def _path(self, run: int) -> str:
        return f"{self._folder}/upto={run}"


def _in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``part`` of their position; rows without a position are in the last."""
    shares = [k / PARTS for k in range(1, PARTS)]
    bounds = sorted(set(rows.agg(F.percentile_approx("position", shares)).first()[0] or []))
    part = sum(((F.col("position") > bound).cast("int") for bound in bounds), F.lit(0))
    return rows.withColumn("part", F.when(F.col("position").isNull(), len(bounds)).otherwise(part))


def live_lookup(events: DataFrame, batch_id: int, log: ChangeLog, records: DataFrame, key: str, position: str) -> DataFrame:
    """``(position, key, found, the record's other columns, changes)`` for every request in a batch,
    whose changes are added to the ``log``.

    ``events`` has the text ``key``, a whole number ``position`` and a struct ``change``, null for
    requests.  A change sets the columns of its struct in the record with exactly that key, or
    makes such a record with the other columns null.  A request sees all changes with a smaller
    position that came in its own or an earlier batch.  ``changes`` counts those of its key.
    Null keys are never found, and their changes are ignored.
    """
    sets = events.schema["change"].dataType
    others = [f for f in records.schema.fields if f.name != key]
    rows = events.select(F.col(position).alias("position"), F.col(key).alias("key"),
                         F.to_json("change", {"ignoreNullFields": "false"}).alias("change"))
    keyed = _in_parts(rows.where("key is not null"))
    totals = keyed.where("change is not null").groupBy("key", "part").agg(
        F.count("*").alias("n"), F.max(F.struct(F.col("position").isNull().alias("late"), "position", "change"))["change"].alias("change"))
    log.add(totals, batch_id)

    # at one position requests come before changes
    onward = Window.partitionBy("key", "part").orderBy(F.col("position").asc_nulls_last(), F.col("change").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = keyed.select("position", "key", "part", "change", F.count("change").over(onward).alias("own"),
                        F.last("change", True).over(onward).alias("last")).where("change is null").drop("change")
    earlier = log.before(batch_id)
    if earlier is not None:
        # earlier batches are parts before the first, in their order
        earlier = earlier.join(keyed.select("key"), "key", "left_semi")
        totals = totals.unionByName(earlier.select("key", (F.col("batch") - batch_id).cast("int").alias("part"), "n", "change"))
    history = totals.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "n", "change"))).alias("history"))
    record = F.struct(*[f.name for f in others]) if others else F.lit(0)
    table = records.select(F.col(key).alias("known"), record.alias("record"))
    table = table.join(history, table["known"] == history["key"], "full").select(
        F.coalesce("known", "key").alias("of"), "known", "record", "history")
    joined = seen.join(table, seen["key"] == table["of"], "left").withColumn("before", F.expr("filter(history, x -> x.part < part)"))
    joined = joined.select(
        "position", "key", "known", "record",
        F.expr("own + coalesce(aggregate(before, 0L, (n, x) -> n + x.n), 0L)").alias("changes"),
        F.expr("coalesce(last, get(before, size(before) - 1).change)").alias("change"))
    without = rows.where("key is null and change is null").select("position", "key", F.lit(0).cast("long").alias("changes"))
    joined = joined.unionByName(without, allowMissingColumns=True).withColumn("set", F.from_json("change", sets))
    changed, now = F.col("changes") > 0, []
    for field in others:
        old = F.col("record")[field.name]
        now.append((F.when(changed, F.col("set")[field.name]).otherwise(old) if field.name in sets.names else old).alias(field.name))
    return joined.select(F.col("position").alias(position), F.col("key").alias(key), (changed | F.col("known").isNotNull()).alias("found"), *now, "changes")


def start_live_lookup(events: DataFrame, records: DataFrame, key: str, position: str, out_dir: str, checkpoint: str,
                      every: str | None = None):
    """Start the stream of ``events``; each request is answered once, on arrival (see :func:`live_lookup`).

    The answers of each batch lie in a folder ``batch=N`` of ``out_dir``, and the log of changes
    in the folder ``changes`` of the ``checkpoint``.
    """
    log = ChangeLog(events.sparkSession, f"{checkpoint}/changes")

    def each(batch: DataFrame, batch_id: int) -> None:
        # one micro-batch is read several times; keep it for the batch's duration only
        batch.persist()
        try:
            live_lookup(batch, batch_id, log, records, key, position).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    return events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger_of(every)).start()
