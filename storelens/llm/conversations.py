"""Formatting chats stored as reply trees into training conversations.

Every reply names the turn it answers, so a tree holds as many conversations as it
has leaves. Paths are found by self-joins in which each turn's known ancestor
doubles its distance every time, so a path of a thousand turns takes ten joins. The
best-scored branches of each tree are written as one text each, with the stretches
that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table, stored

# A turn reads <|role|>text<|end|>. Inside roles and texts these characters are
# replaced, so the marks can't occur there and every text can be had back.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def _ancestors(turns: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each turn's ancestor 1, 2, 4, ... steps up, and every turn's score from its root on.

    A turn leaves the search once nothing lies so far above it, so that a few long chats
    don't make all others be read again. Turns in a circle never reach a first turn and
    have no score.
    """
    parents = turns.select("conv_id", F.col("node").alias("up"))
    level = stored(
        turns.join(parents.withColumn("known", F.lit(True)), ["conv_id", "up"], "left").select(
            "conv_id", "node", F.when(F.col("known"), F.col("up")).alias("up"), "score"
        ),
        "reply-ancestors",
    )
    levels, rooted, open_before = [], level.filter(F.col("up").isNull()), None
    while True:
        still_open = level.filter(F.col("up").isNotNull())
        count = still_open.count()
        if count in (0, open_before):
            return levels, rooted
        levels.append(still_open)
        open_before = count
        above = still_open.unionByName(rooted).select(
            "conv_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more")
        )
        level = stored(
            still_open.join(above, ["conv_id", "up"]).select(
                "conv_id", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")
            ),
            "reply-ancestors",
        )
        rooted = stored(rooted.unionByName(level.filter(F.col("up").isNull())), "rooted-turns")


def best_paths(turns: DataFrame, branches: int = 1) -> DataFrame:
    """The turns on each tree's best root-to-leaf paths.

    Reads `conv_id`, `node`, `up` (the turn answered, null at a root) and `score`.
    Paths rank by the sum of their scores, then by the smaller last turn. Returns
    `conv_id`, `branch` (rank from 1), `node` and `back` (steps before the last
    turn).
    """
    levels, rooted = _ancestors(turns)
    answered = turns.select("conv_id", F.col("up").alias("node")).filter(F.col("node").isNotNull())
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), "node")
    path = (
        rooted.join(answered, ["conv_id", "node"], "left_anti")
        .withColumn("branch", F.row_number().over(best))
        .filter(F.col("branch") <= branches)
        .select("conv_id", "branch", "node", F.lit(0).alias("back"))
    )
    for step in reversed(range(len(levels))):
        further = path.join(levels[step].select("conv_id", "node", "up"), ["conv_id", "node"]).select(
            "conv_id", "branch", F.col("up").alias("node"), (F.col("back") + (1 << step)).alias("back")
        )
        # Stored, or its plan would double at every level.
        path = stored(path.unionByName(further), "reply-paths")
    return path


def format_conversations(turns: DataFrame, branches: int = 1) -> DataFrame:
    """One text per chosen branch of every reply tree.

    Reads `conv_id`, `node`, `up`, `role`, `text` and `score`. `node` is unique in
    its tree; an `up` that names no turn counts as null. Returns `conv_id`,
    `branch`, `formatted` and `loss`, the stretches of assistant text in it (start
    and end in code points, end exclusive). Null roles, texts and scores count as
    empty and 0. Trees without a first turn (all in a circle) and empty tables give
    no rows.
    """
    turns = stored(
        turns.select(
            "conv_id",
            "node",
            "up",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        ),
        "reply-turns",
    )
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    said = best_paths(turns.select("conv_id", "node", "up", "score"), branches).join(
        turns.select(
            "conv_id",
            "node",
            "role",
            F.length(head).alias("skip"),
            F.concat(head, escape(F.col("text")), F.lit("<|end|>")).alias("turn"),
        ),
        ["conv_id", "node"],
    )
    before = (
        Window.partitionBy("conv_id", "branch").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("skip")
    placed = said.withColumn("start", start).withColumn(
        "end", F.col("start") + F.length("turn") - F.col("skip") - F.lit(len("<|end|>"))
    )
    lines = F.array_sort(F.collect_list(F.struct("start", "end", "role", "turn")))
    return (
        placed.groupBy("conv_id", "branch")
        .agg(lines.alias("turns"))
        .select(
            "conv_id",
            "branch",
            F.array_join("turns.turn", "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda x: x["role"] == TRAINED_ROLE),
                lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")),
            ).alias("loss"),
        )
    )


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Stored chats as reply trees of one branch: each turn answers the one before.

    Turns are ordered by `turn` (null last), then role and text, so repeated turn
    numbers have a fixed order.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return conversations.select(
        "conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"), F.lit(1.0).alias("score")
    ).withColumn("up", F.when(F.col("node") > 1, F.col("node") - 1))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted texts gets: turns and trained text, as counts and digests."""
    turns = F.transform(
        F.filter(F.split("formatted", r"<\|end\|>"), lambda x: x != ""),
        lambda x: F.concat(
            unescape(F.substring_index(F.substr(x, F.lit(3)), "|>", 1)),
            F.lit("\n"),
            unescape(F.regexp_replace(x, "^[^>]*>", "")),
            F.lit("\n"),
        ),
    )
    trained = F.transform(
        "loss", lambda x: unescape(F.substr(F.col("formatted"), x["start"] + 1, x["end"] - x["start"]))
    )
    return formatted.select(
        "conv_id", "formatted", turns.alias("turns"), F.array_join(trained, "").alias("trained")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format all chats of a table and read them back."""
    return read_back(format_conversations(reply_chains(conversations)))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All stored conversations, formatted and read back."""
    return formatted_chats(corpus_table(spark, folder, "conversations"))
