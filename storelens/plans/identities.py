"""Customer ids that belong to one person.

People register again with another id but keep their email address or phone number. Ids
that share one are linked, and everyone reached by a chain of links is one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import amount
from storelens.operators.components import connected_components
from storelens.sources import Store, load_store
from storelens.sources.runs import finish_run, new_run, output_of_store, read_newest


def contact_keys(customer: DataFrame) -> DataFrame:
    """Each id's distinct contacts: `customer_id`, `kind` and `value`.

    Emails ignore case and outer spaces, phones everything but digits. What is then
    empty is no contact.
    """
    email = F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value"))
    phone = F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value"))
    return customer.select("customer_id", F.inline(F.array(email, phone))).filter(F.length("value") > 0).distinct()


def match_customers(customer: DataFrame) -> DataFrame:
    """Map every `customer_id` to its `person_id`, the smallest id of the same person.

    A contact links its ids to the smallest of them, not to each other, so a number that
    thousands share adds thousands of links and not millions.
    """
    keys = contact_keys(customer)
    first = keys.groupBy("kind", "value").agg(F.min("customer_id").alias("dst"), F.count(F.lit(1)).alias("ids"))
    # Most contacts belong to one id; leaving them out keeps the join to shared ones.
    shared = first.filter(F.col("ids") > 1)
    links = keys.join(shared, ["kind", "value"]).select(F.col("customer_id").alias("src"), "dst")
    people = connected_components(customer.select(F.col("customer_id").alias("id")), links)
    return people.select(F.col("id").alias("customer_id"), F.col("component").alias("person_id"))


def purchases_per_person(people: DataFrame, invoice: DataFrame) -> DataFrame:
    """One row per person: all their ids, and the number and sum of their invoices.

    `people` maps `customer_id` to `person_id`. Invoices of other ids are left out.
    Someone without invoices has 0 of them and no revenue.
    """
    bought = invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue"))
    return (
        people.join(bought, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
            F.coalesce(F.sum("invoices"), F.lit(0)).cast("long").alias("number_of_invoice"),
            amount(F.sum("revenue")).alias("total_revenue"),
        )
    )


def build_identities(store: Store, out_dir: str) -> DataFrame:
    """Write the map from customer to person under `out_dir` and return each person's purchases."""
    spark = store.customer.sparkSession
    run = new_run(out_dir)
    match_customers(store.customer).write.parquet(f"{run}/people")
    finish_run(spark, out_dir, run)
    return purchases_per_person(read_newest(spark, out_dir, "people"), store.invoice)


def customer_identities_job(spark: SparkSession, path: str) -> DataFrame:
    """Match the customers of a store folder and total what each person bought."""
    return build_identities(load_store(spark, path), output_of_store(spark, "customer_identities", path))
