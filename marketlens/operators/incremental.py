"""Stored aggregates that take over deliveries or changed groups.

A :class:`MergedTable` is brought up to date by merges.  A merge adds a
delivery's sums to the stored ones and writes the partitions that it touches
anew, in a folder of its own; the table is the newest complete copy of each
partition.  Readers therefore never see half a merge, reading costs the same after any
number of merges, and a merge that was stopped is simply run again.

:func:`replace_groups` serves streaming aggregates in update mode, whose
batches carry new absolute values: only the partitions they fall in are read,
merged and written back by dynamic partition overwrite.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.matching import with_possible_match
from marketlens.sources.storage import matching_paths, path_exists

# The groups of one partition are merged by at most this many tasks.
SHARES = 16


@dataclass(frozen=True)
class MergedTable:
    """Sums of ``measures`` per ``keys``, in folders by ``partition``, which is one of the keys.

    ``rows`` is the measure that counts rows: a group whose count falls to
    zero is gone.  One merge runs at a time; any number of readers may.
    Folders of partitions that later merges replaced stay until their owner
    removes them.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    partition: str
    rows: str

    def delivery_path(self, batch_id: str) -> str:
        """Where a delivery's own sums are kept, so that it can be taken back."""
        return f"{self.path.rstrip('/')}_deliveries/{quote(batch_id, safe='')}"

    def merges(self, spark: SparkSession) -> list[tuple[str, str, str]]:
        """Folder, batch id and replaced batch id (as quoted) of every complete merge, oldest first."""
        done = matching_paths(spark, f"{self.path.rstrip('/')}/merge=*/_SUCCESS")
        folders = sorted(p.rsplit("/", 1)[0] for p in done)
        return [(f, *f.rsplit("merge=", 1)[1].split("+")[1:]) for f in folders]

    def is_applied(self, spark: SparkSession, batch_id: str) -> bool:
        return quote(batch_id, safe="") in [batch for _, batch, _ in self.merges(spark)]

    def _stored(self, spark: SparkSession) -> DataFrame:
        newest = {}
        for folder, _, _ in self.merges(spark):
            newest |= {p.rsplit("/", 1)[1]: p for p in matching_paths(spark, f"{folder}/{self.partition}=*")}
        if not newest:
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(self.schema).option("basePath", self.path).parquet(*newest.values())
        return stored.select(self.schema.fieldNames())

    def _summed(self, rows: DataFrame, *more_keys: str) -> DataFrame:
        sums = rows.groupBy(*self.keys, *more_keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        return sums.select([F.col(f.name).cast(f.dataType) for f in self.schema])

    def _added(self, stored: DataFrame, change: DataFrame) -> DataFrame:
        """The stored groups with the change added.  Groups that it cannot contain are passed on without a shuffle."""
        marked = with_possible_match(stored, change, list(self.keys))
        names = self.schema.fieldNames()
        # Each partition's groups are dealt to some tasks, which both add up and write them: one shuffle.
        share = F.pmod(F.xxhash64(*self.keys), F.lit(SHARES))
        affected = marked.where("may_match").select(names).unionByName(change)
        dealt = affected.withColumn("_share", share).repartition(self.partition, "_share")
        return self._summed(dealt, "_share").unionByName(marked.where("NOT may_match").select(names))

    def read(self, spark: SparkSession) -> DataFrame:
        """The groups that have rows, over all merged deliveries."""
        return self._stored(spark).where(F.col(self.rows) > 0)

    def merge(self, sums: DataFrame, batch_id: str, replaces: str | None = None) -> bool:
        """Add a delivery's ``sums``, one row per group, to the table; False if it was merged before.

        With ``replaces``, the delivery merged under that id is taken back in
        the same step.  Partitions without groups of either delivery keep
        their files.
        """
        spark = sums.sparkSession
        merges = self.merges(spark)
        batch, old = quote(batch_id, safe=""), quote(replaces or "", safe="")
        if batch in [b for _, b, _ in merges]:
            return False
        if replaces and (old not in [b for _, b, _ in merges] or old in [o for _, _, o in merges]):
            raise ValueError(f"{replaces} is not a merged delivery that can be replaced")
        names = self.schema.fieldNames()
        sums.select(names).write.mode("overwrite").parquet(self.delivery_path(batch_id))
        change = spark.read.schema(self.schema).parquet(self.delivery_path(batch_id))
        if replaces:
            taken_back = spark.read.schema(self.schema).parquet(self.delivery_path(replaces))
            change = change.unionByName(taken_back.withColumns({m: -F.col(m) for m in self.measures}))
        # Groups that lost all their rows are stored with a count of zero, so
        # that a partition left without groups still replaces its older copy.
        touched = self._stored(spark).where(touched_partitions(change, self.partition))
        folder = f"{self.path.rstrip('/')}/merge={len(merges):06d}+{batch}+{old}"
        merged = self._added(touched, change) if merges or replaces else change
        merged.write.mode("overwrite").partitionBy(self.partition).parquet(folder)
        return True


@dataclass(frozen=True)
class GroupTable:
    """Groups identified by ``keys``, in folders by ``partition``, which is one of the keys."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition: str

    def staging_path(self, batch_id: str) -> str:
        return f"{self.path.rstrip('/')}_staging/{batch_id}"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(self.schema.fieldNames())


def _merge(existing: DataFrame, changed: DataFrame, table: GroupTable) -> DataFrame:
    """Stored groups with the changed ones in place of their old values."""
    condition = reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in table.keys])
    kept = existing.alias("o").join(changed.alias("n"), condition, "left_anti")
    return kept.select(table.schema.fieldNames()).unionByName(changed.select(table.schema.fieldNames()))


def touched_partitions(delta: DataFrame, partition: str) -> Column:
    """Filter selecting the stored partitions a batch touches, null
    partition included.  The distinct partition values of a batch are
    bounded by the table's partition count, so they are gathered as
    literals and the filter prunes folders at planning time."""
    values = [r[0] for r in delta.select(partition).distinct().collect()]
    column = F.col(partition)
    known = [v for v in values if v is not None]
    condition = column.isin(known) if known else F.lit(False)
    if len(known) < len(values):
        condition = condition | column.isNull()
    return condition


def replace_groups(spark: SparkSession, table: GroupTable, changed: DataFrame, batch_id: str) -> None:
    """Put the ``changed`` groups in place of the stored ones.

    The merged partitions are first written to a staging folder named after
    the batch and then copied over the table.  A batch replayed after a stop
    uses its own complete staging folder, so a partition that was being
    swapped at the stop is whole again.
    """
    if not path_exists(spark, table.path):
        changed.select(table.schema.fieldNames()).write.partitionBy(table.partition).parquet(table.path)
        return
    staging = table.staging_path(batch_id)
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        current = table.read(spark).filter(touched_partitions(changed, table.partition))
        _merge(current, changed, table).write.mode("overwrite").partitionBy(table.partition).parquet(staging)
    staged = spark.read.schema(table.schema).parquet(staging).select(table.schema.fieldNames())
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(table.partition)
        .parquet(table.path)
    )
