"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.store import new_output_folder, table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus, as stored."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and return it read back.

    What follows neither recomputes `df` nor depends on executors that held parts
    of it.
    """
    path = new_output_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a table of ids that may be sent to every task: at most 64 MB of them.
BROADCAST_IDS = 4_000_000


def sent_if_few(table: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it has at most BROADCAST_IDS rows."""
    return F.broadcast(table) if table.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else table


def rows_named(df: DataFrame, ids: DataFrame, column: str | list[str], how: str = "left_semi") -> DataFrame:
    """The rows of `df` whose `column` (or columns) is among the ids (`how` left_anti: is not).

    `ids` is a stored table of these columns only. Few ids go to the tasks that read
    `df`, so that its texts stay where they lie; many are joined by a shuffle.
    """
    return df.join(sent_if_few(ids), column, how)


def once_each(df: DataFrame, repeated: DataFrame, keys: list[str]) -> DataFrame:
    """`df` with one of all rows that agree in `keys`. `repeated` is a stored table of the keys that occur twice."""
    if repeated.isEmpty():
        return df
    return rows_named(df, repeated, keys, "left_anti").unionByName(rows_named(df, repeated, keys).dropDuplicates(keys))
