"""Pieces that several text operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.settings import run_dir

#: White space other than the blank: tab, line feed, vertical tab, form feed, carriage return.
OTHER_GAPS = "\t\n\v\f\r"


def words(text: Column) -> Column:
    """The words of a text in order, as white space of ASCII parts them; none for null.

    Splitting at one plain character is several times faster than at an expression.
    """
    blank = reduce(lambda t, gap: F.replace(t, F.lit(gap), F.lit(" ")), OTHER_GAPS, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(blank, " "), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it inside lambdas."""
    return F.transform(F.array(value), use)[0]


def saved(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Large rows need few ``rows_per_file`` (0: any number), as a reader holds the rows of a file together.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], into: str = "position") -> DataFrame:
    """Number all rows from 0 in the order of the columns ``order``, without a single-task sort.

    Rows are range-partitioned and sorted; each partition's rows are counted and
    the counts, one per partition, are summed up to give every partition its
    start. Rows equal in all of ``order`` get their numbers in any order, so
    name enough columns. ``df`` is evaluated twice (once to find the ranges).
    """
    placed = saved(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")),
        "numbered",
    )
    starts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"),
    )
    return (
        placed.join(F.broadcast(starts), "_part")
        .withColumn(into, F.col("_start") + F.col("_at"))
        .drop("_part", "_at", "_start")
    )
