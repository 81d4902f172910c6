"""A per-tick result kept as one folder per micro-batch, the latest batch winning per tick.

Each micro-batch recomputes the ticks its records can change and writes them, together
with one coverage row per tick it recomputed, to ``<root>/batch=<id>``.  A replayed batch
(after a failure or restart) overwrites its own folder, so writes are idempotent.
Readers take, for every tick, the rows of the latest batch that covered it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

BATCH = "batch"


class TickFolder:
    def __init__(self, root: str, schema: StructType, tick_col: str = "ts"):
        self.root = root.rstrip("/")
        self.schema = schema
        self.tick_col = tick_col

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH}={int(batch_id):012d}"

    def write(self, rows: DataFrame, covered: DataFrame, batch_id: int) -> None:
        """``rows`` hold the result for the ticks in ``covered`` (one column, the tick)."""
        data = rows.select(*self.schema.fieldNames()).withColumn("_cover", F.lit(False))
        marks = covered.select(F.col(self.tick_col))
        for f in self.schema.fields:
            if f.name != self.tick_col:
                marks = marks.withColumn(f.name, F.lit(None).cast(f.dataType))
        marks = marks.select(*self.schema.fieldNames()).withColumn("_cover", F.lit(True))
        data.unionByName(marks).write.mode("overwrite").parquet(self.batch_path(batch_id))

    def changes(self, rows: DataFrame, covered: DataFrame, batch_id: int,
                keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        """What of ``rows`` and ``covered`` differs from the results before this batch.

        For folders with one row per tick; ``keep`` caches a table that is read twice.
        """
        tick, values = self.tick_col, F.struct(*[c for c in self.schema.fieldNames() if c != self.tick_col])
        first, last = covered.agg(F.min(tick), F.max(tick)).first()
        before = self.read(covered.sparkSession, batch_id - 1).filter(F.col(tick).between(first, last))
        changed = keep(covered.join(rows.select(tick, values.alias("new")), tick, "left")
                       .join(before.select(tick, values.alias("old")), tick, "left")
                       .filter(~F.col("new").eqNullSafe(F.col("old"))))
        return changed.filter(F.col("new").isNotNull()).select(tick, "new.*"), changed.select(tick)

    def read(self, spark: SparkSession, through_batch: int | None = None) -> DataFrame:
        """The current rows, or those after an earlier batch."""
        schema = StructType([*self.schema.fields, StructField("_cover", BooleanType()),
                             StructField(BATCH, LongType())])
        raw = spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        if through_batch is not None:
            raw = raw.filter(F.col(BATCH) <= through_batch)
        latest = raw.filter("_cover").groupBy(self.tick_col).agg(F.max(BATCH).alias(BATCH))
        rows = raw.filter(~F.col("_cover"))
        return rows.join(latest, [self.tick_col, BATCH]).select(*self.schema.fieldNames())
