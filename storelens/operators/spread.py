"""Dealing large tables out over enough tasks.

Joins and groupings keep rows in a task's memory. The session's number of shuffle
partitions doesn't know how large a table is, and small columns pack so well that a
partition of a few megabytes can hold many millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
# Up to here the session's own partitions are small enough.
SMALL_TABLE = 10 * ROWS_PER_TASK


def tasks_for(rows: int) -> int:
    """How many tasks a table of `rows` rows is dealt out over; 0 leaves it to the session."""
    return 0 if rows <= SMALL_TABLE else rows // ROWS_PER_TASK


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, of about `rows` rows, dealt out by `keys` with about ROWS_PER_TASK rows in each task.

    Joins and groupings by the same keys that follow use these partitions.
    """
    tasks = tasks_for(rows)
    return df.repartition(tasks, *keys) if tasks else df


def in_parts(df: DataFrame, tasks: int, key: str) -> DataFrame:
    """`df` with a column `part`, the number of the task that gets all rows of a `key`.

    Joins and groupings by `part` and any other columns stay in these tasks, so each task
    can sum up its own rows before they are dealt out anew. With 0 tasks rows stay put.
    """
    if not tasks:
        return df.withColumn("part", F.lit(0))
    return df.withColumn("part", F.pmod(F.xxhash64(key), F.lit(tasks)).cast("int")).repartitionById(tasks, "part")


def lookup(df: DataFrame, rows: int) -> DataFrame:
    """`df`, of about `rows` rows and few for each key, to be joined to a much larger table.

    A large one is hashed in each task, so that the larger table isn't sorted and its rows
    pass through, however many share a key.
    """
    return df if rows <= 2 * ROWS_PER_TASK else df.hint("shuffle_hash")
