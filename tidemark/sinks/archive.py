"""A lasting archive of thinned samples, for rows that their source expires.

Every run archives the rows it sees. The rows of a host and minute replace all
that were archived for them, because a later run may know a later sample of
that minute. Ties and repeated rows stay as often as they are. Archives
are GZIP Parquet tables, one folder per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timecols import truncate_minute
from tidemark.operators.thinning import last_per_minute
from tidemark.sinks.store import RollupStore

#: Column of the stored files that holds the minute of each row.
MINUTE_COL = "archived_minute"


class SampleArchive:
    """Archived measurements below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = RollupStore(spark, root, compression="gzip")

    def merge(self, table: str, rows: DataFrame, keys: Sequence[str] = ("host",), time_col: str = "time") -> None:
        """Thin ``rows`` and let them replace what is archived for their keys and minutes.

        Only the days that ``rows`` touch are rewritten. A merge that stops
        part-way can be repeated; repeating it changes nothing.
        """
        if MINUTE_COL in rows.columns:
            raise ValueError(f"column name {MINUTE_COL!r} is reserved by the archive")
        kept = last_per_minute(rows, keys, time_col).withColumn(MINUTE_COL, truncate_minute(time_col))
        self.store.merge(table, None, kept, keys, MINUTE_COL)

    def read(self, table: str) -> DataFrame:
        """All archived rows of a table, with the columns of the table."""
        return self.store.read(table).drop(MINUTE_COL)
