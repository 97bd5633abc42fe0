"""What streaming jobs keep between micro-batches: a log of thinned rows, and one of changed bins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.timecols import col
from tidemark.operators.downsample import drop_incomplete_bins
from tidemark.operators.thinning import last_per_minute
from tidemark.sinks.store import PARTITION_COL, RollupStore, if_there

#: The partition column of the log of bins.
BATCH_COL = "_batch"


class ThinnedLog:
    """Thinned rows of a stream, kept as an append-only log of per-batch results.

    Thinning composes: ``thin(A + B) == thin(thin(A) + thin(B))``, ties and
    repeats included. So each micro-batch thins only its own rows and appends
    them under ``batch=<id>``; reading the log thins it once more. A batch
    costs in proportion to its own size (nothing stored is rewritten), and a
    batch replayed after a failure overwrites its own folder, so it is counted
    once. The log is partitioned by batch and UTC date, so readers that need a
    time range prune by date.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = ("host",), time_col: str = "time"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.time_col = time_col

    def append(self, batch: DataFrame, batch_id: int) -> None:
        thinned = last_per_minute(batch, self.keys, self.time_col)
        (
            thinned.withColumn(PARTITION_COL, col(self.time_col).cast("date"))
            .write.mode("overwrite")
            .partitionBy(PARTITION_COL)
            .parquet(f"{self.root}/batch={batch_id}")
        )

    def _log(self) -> DataFrame | None:
        return if_there(lambda: self.spark.read.parquet(self.root))

    def _base(self) -> tuple[DataFrame | None, int]:
        """The newest compacted base and the last batch it covers (-1 when there is none)."""
        bases = if_there(lambda: self.spark.read.parquet(f"{self.root}_base"))
        if bases is None:
            return None, -1
        upto = bases.agg(F.max("upto")).first()[0]
        return bases.where(F.col("upto") == upto), int(upto)

    def _rows(self, schema: StructType, upto: int | None = None) -> DataFrame:
        names = schema.fieldNames()
        base, covered = self._base()
        log = self._log()
        parts = [] if base is None else [base.select(*[col(c) for c in names])]
        if log is not None:
            recent = log.where(F.col("batch") > F.lit(covered))
            if upto is not None:
                recent = recent.where(F.col("batch") <= F.lit(upto))
            parts.append(recent.select(*[col(c) for c in names]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b), parts)

    def read(self, schema: StructType) -> DataFrame:
        """The thinned rows of everything appended so far, columns as in ``schema``.

        The newest compacted base plus the batches after it, thinned once more.
        """
        return last_per_minute(self._rows(schema), self.keys, self.time_col)

    def compact(self, schema: StructType, upto: int) -> None:
        """Thin the base and batches up to ``upto`` into a new base ``upto=<upto>``.

        Readers then skip those batches, so the read cost stays bounded by the
        base and the batches since. Nothing is deleted: older bases and batch
        folders stay until a retention job removes them, and a compaction that
        fails part-way is simply run again.
        """
        rows = last_per_minute(self._rows(schema, upto), self.keys, self.time_col)
        rows.write.mode("overwrite").parquet(f"{self.root}_base/upto={upto}")


class ThinningSink:
    """``foreachBatch`` handler that appends each micro-batch's thinned rows to a :class:`ThinnedLog`."""

    def __init__(self, root: str, spark: SparkSession, keys: Sequence[str] = ("host",), time_col: str = "time"):
        self.log = ThinnedLog(spark, root, keys, time_col)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch, batch_id)


class BinSink:
    """``foreachBatch`` handler for the bins a stateful rollup changed in a micro-batch.

    Every changed bin is added to the log ``bins`` (incomplete ones included),
    in a folder per batch; of a bin in several batches, the last one counts. So
    a batch costs in proportion to its own size. With ``publish`` set, the
    rollup table ``publish_table`` is kept current too: complete bins replace
    stored rows; a bin that became incomplete is taken out again, or, if the
    store held a row for it before the stream started (kept in
    ``base_table``), that row returns. A replayed batch overwrites its own
    folder and replaces rows by key, so it changes nothing.
    """

    def __init__(
        self,
        state: RollupStore,
        numeric: Sequence[str],
        keys: Sequence[str] = ("host",),
        time_col: str = "time",
        publish: RollupStore | None = None,
        publish_table: str | None = None,
        base_table: str | None = None,
    ):
        self.state = state
        self.bins = f"{state.root}/bins"
        self.numeric = tuple(numeric)
        self.keys = tuple(keys)
        self.time_col = time_col
        self.publish = publish
        self.publish_table = publish_table
        self.base_table = base_table

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        on = [*self.keys, self.time_col]
        logged = f"{self.bins}/{BATCH_COL}={batch_id}"
        changed.write.mode("overwrite").parquet(logged)
        if self.publish is None:
            return
        fresh = self.state.spark.read.schema(changed.schema).parquet(logged)
        if fresh.isEmpty():
            return
        complete = drop_incomplete_bins(fresh, self.numeric)
        incomplete = fresh.select(*[col(c) for c in on]).join(
            complete.select(*[col(c) for c in on]), on=on, how="left_anti"
        )
        add = complete
        if self.base_table is not None and self.publish.exists(self.base_table):
            restore = self.publish.read(self.base_table).join(incomplete, on=on, how="left_semi")
            add = complete.unionByName(restore, allowMissingColumns=True)
        self.publish.merge(self.publish_table, fresh.select(*[col(c) for c in on]), add, self.keys, self.time_col, stored=True)

    def read(self, complete_only: bool = True) -> DataFrame:
        on = [*self.keys, self.time_col]
        logged = self.state.spark.read.parquet(self.bins)
        # By position, as names may differ in case only.
        means = F.struct(*[col(f).alias(f"c{i}") for i, f in enumerate(self.numeric)])
        out = (
            logged.groupBy(*[col(c) for c in on]).agg(F.max_by(means, BATCH_COL).alias("_means"))
            .select(*[col(c) for c in on], *[F.col(f"_means.c{i}").alias(f) for i, f in enumerate(self.numeric)])
        )
        return drop_incomplete_bins(out, self.numeric) if complete_only else out
