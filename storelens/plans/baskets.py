"""What is bought together and what follows: rules and steps between the genres of invoices.

Association rules hold between genres of one invoice, over sets of any size.
Invoices with equal genre sets are counted first, so the search runs over different
baskets, of which there are far fewer. Frequent sets then grow by one genre at a time:
a set can only be frequent if the set without its last genre is, so each level reads
the baskets that hold a frequent set of the level before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.spread import spread
from storelens.plans.facts import labelled_lines, track_labels
from storelens.sources import Store, load_store


def invoice_genres(store: Store) -> DataFrame:
    """The genre names of every invoice that has any: `invoice_id` and `items` in code point order."""
    names = track_labels(store, album=False, artist=False).select("track_id", "genre_name")
    invoices = spread(store.invoice.select("invoice_id"), store.invoice_line.count(), "invoice_id").distinct()
    return labelled_lines(store, names).join(invoices, "invoice_id").groupBy("invoice_id").agg(F.array_sort(F.collect_set("genre_name")).alias("items"))


def genre_baskets(store: Store) -> DataFrame:
    """The different genre sets of invoices, `items`, and how many invoices have each, `n`."""
    return invoice_genres(store).groupBy("items").agg(F.count(F.lit(1)).alias("n"))


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of items that at least `least` baskets hold: `items` (sorted) and `n`.

    `baskets` holds `items` (a sorted array of different items) and `n`. Each level is
    checkpointed, so its plan doesn't grow with the size of the sets.
    """
    held = baskets.select("items", "n", F.explode("items").alias("item")).withColumn("found", F.array("item"))
    levels = []
    while True:
        frequent = held.groupBy("found").agg(F.sum("n").alias("found_n")).filter(F.col("found_n") >= least).checkpoint()
        if frequent.isEmpty():
            break
        levels.append(frequent)
        further = F.filter("items", lambda x: x > F.element_at("found", -1))
        held = (
            held.join(frequent.select("found"), "found", "left_semi")
            .select("items", "n", "found", F.explode(further).alias("item"))
            .withColumn("found", F.concat("found", F.array("item")))
            .checkpoint()
        )
    return reduce(DataFrame.unionByName, levels or [frequent]).select(F.col("found").alias("items"), F.col("found_n").alias("n"))


def association_rules(baskets: DataFrame, percent: int = 1) -> DataFrame:
    """Rules from every set of two or more items that at least `percent` of all baskets hold.

    One row per set and choice of `consequent`; `antecedent` lists the other items.
    `support` is the share of baskets with the whole set, `confidence` its share among
    those with the antecedent, and `lift` the confidence over the consequent's own share.
    Without baskets there are no rules.
    """
    baskets = baskets.checkpoint()
    total = baskets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sets = frequent_sets(baskets, max(1, -(-total * percent // 100))).checkpoint()
    rules = (
        sets.filter(F.size("items") > 1)
        .select("items", F.col("n").alias("basket_count"), F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_except("items", F.array("consequent")))
    )
    others = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("antecedent_n"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("consequent_n"))
    confidence = F.col("basket_count") / F.col("antecedent_n")
    return rules.join(others, "antecedent").join(alone, "consequent").select(
        "antecedent",
        "consequent",
        "basket_count",
        (F.col("basket_count") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("consequent_n") / F.lit(total))).alias("lift"),
    )


def genre_association_rules_job(spark: SparkSession, path: str) -> DataFrame:
    """Rules between genres that at least one invoice in a hundred has together."""
    return association_rules(genre_baskets(load_store(spark, path)))


def next_genre(store: Store) -> DataFrame:
    """How often each genre follows another on a customer's next invoice.

    Invoices without genres are left out; the others of a customer are ordered by date,
    then id, and each forms a step with the one after it. Per pair of `genre_name` on the
    earlier and `next_genre_name` on the later invoice: `times` (steps), `customers`
    (different ones) and `next_share`, the share of all steps from `genre_name`.
    """
    order = Window.partitionBy("customer_id").orderBy("invoice_date", "invoice_id")
    bought = (
        invoice_genres(store)
        .join(store.invoice.select("invoice_id", "customer_id", "invoice_date"), "invoice_id")
    )
    steps = (
        # Dealt out by the number of lines, as an invoice gives a pair for each of its genres.
        spread(bought, store.invoice_line.count(), "customer_id")
        .select("customer_id", "items", F.lead("items").over(order).alias("next_items"))
        .filter(F.col("next_items").isNotNull())
        # A customer's equal steps are counted before they are spread out into pairs.
        .groupBy("customer_id", "items", "next_items")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = (
        steps.select("customer_id", "next_items", "n", F.explode("items").alias("genre_name"))
        .select("customer_id", "genre_name", "n", F.explode("next_items").alias("next_genre_name"))
        .groupBy("genre_name", "next_genre_name", "customer_id")
        .agg(F.sum("n").alias("n"))
    )
    pairs = per_customer.groupBy("genre_name", "next_genre_name").agg(
        F.sum("n").alias("times"), F.count(F.lit(1)).alias("customers")
    )
    left = steps.select("n", F.explode("items").alias("genre_name")).groupBy("genre_name").agg(F.sum("n").alias("steps"))
    return pairs.join(left, "genre_name").select(
        "genre_name", "next_genre_name", "times", "customers", (F.col("times") / F.col("steps")).alias("next_share")
    )


def next_genre_job(spark: SparkSession, path: str) -> DataFrame:
    """Genres that follow each other in a store's invoices."""
    return next_genre(load_store(spark, path))


NEXT_GENRE_SQL = """
WITH b AS (SELECT DISTINCT i.customer_id, i.invoice_date, i.invoice_id, g.name FROM invoice_line il
           JOIN invoice i USING (invoice_id) JOIN track t USING (track_id) JOIN genre g USING (genre_id)),
o AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS turn FROM b),
later AS (SELECT DISTINCT customer_id, turn - 1 AS turn FROM o),
s AS (SELECT name, count(*) AS steps FROM o JOIN later USING (customer_id, turn) GROUP BY name)
SELECT a.name AS genre_name, z.name AS next_genre_name, count(*) AS times, count(DISTINCT a.customer_id) AS customers,
       count(*) / any_value(s.steps) AS next_share
FROM o a JOIN o z ON a.customer_id = z.customer_id AND z.turn = a.turn + 1 JOIN s ON s.name = a.name GROUP BY 1, 2
"""
