"""Revenue of sales teams over all levels of management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import amount
from storelens.plans.facts import cleaned
from storelens.plans.sqltext import CLEANED_CUSTOMERS
from storelens.sources import Store, load_store, read_table
from storelens.sources.store import EMPLOYEE_SCHEMA


def team_members(employee: DataFrame) -> DataFrame:
    """Everyone in each leader's team: distinct `leader` and `member`, the leader included.

    Each turn doubles the number of levels looked up, so a chain of a thousand managers
    takes ten turns. Managers who report to each other are in each other's teams.
    """
    ids = employee.select(F.col("employee_id").alias("leader"))
    up = (
        employee.select(F.col("employee_id").alias("member"), F.col("reports_to").alias("leader"))
        .join(ids, "leader", "left_semi")
        .select("member", "leader")
        .checkpoint()
    )
    teams = up.unionByName(ids.select(F.col("leader").alias("member"), "leader")).distinct().checkpoint()
    known = teams.count()
    while True:
        # `up` leads as many levels up as `teams` covers; both reach twice as far afterwards.
        higher = up.withColumnRenamed("leader", "via").join(teams.withColumnRenamed("member", "via"), "via").select("member", "leader")
        teams = teams.unionByName(higher).distinct().checkpoint()
        if teams.count() == known:
            return teams
        known = teams.count()
        up = up.withColumnRenamed("leader", "via").join(up.withColumnRenamed("member", "via"), "via").select("member", "leader").checkpoint()


def sales_team_revenue(store: Store, employee: DataFrame) -> DataFrame:
    """Per employee: own customers and their revenue, and the same summed over the whole team.

    Own customers are those whose support representative the employee is. Everyone counts
    once in a team. Customers of unknown representatives count for nobody.
    """
    revenue = store.invoice.groupBy("customer_id").agg(F.sum("total").alias("revenue"))
    own = (
        store.customer.select("customer_id", F.col("support_rep_id").alias("employee_id"))
        .join(revenue, "customer_id", "left")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("own_customers"), amount(F.sum("revenue")).alias("own_revenue"))
    )
    managers = employee.select(F.col("employee_id").alias("reports_to"), F.col("name").alias("manager_name"))
    none = F.lit(0)
    people = (
        employee.join(own, "employee_id", "left")
        .join(managers, "reports_to", "left")
        .select(
            "employee_id", "name", "title", "manager_name",
            F.coalesce("own_customers", none).cast("long").alias("own_customers"),
            amount(F.coalesce("own_revenue", none)).alias("own_revenue"),
        )
    )
    sums = (
        team_members(employee)
        .join(people.select(F.col("employee_id").alias("member"), "own_customers", "own_revenue"), "member")
        .groupBy(F.col("leader").alias("employee_id"))
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.sum("own_customers").alias("team_customers"),
            amount(F.sum("own_revenue")).alias("team_revenue"),
        )
    )
    return people.join(sums, "employee_id")


def sales_team_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    """Team revenue from a store folder that also holds the employees."""
    return sales_team_revenue(cleaned(load_store(spark, path)), read_table(spark, path, "employee", EMPLOYEE_SCHEMA))


SALES_TEAM_REVENUE_SQL = f"""
WITH RECURSIVE {CLEANED_CUSTOMERS},
own AS (SELECT e.employee_id, count(DISTINCT c.customer_id) AS customers, coalesce(sum(i.total), 0) AS revenue
        FROM employee e LEFT JOIN cleaned c ON c.support_rep_id = e.employee_id
        LEFT JOIN invoice i ON i.customer_id = c.customer_id GROUP BY ALL),
team(leader, member) AS (SELECT employee_id, employee_id FROM employee
                         UNION SELECT team.leader, e.employee_id FROM team JOIN employee e ON e.reports_to = team.member),
sums AS (SELECT leader, count(*) AS size, sum(customers) AS customers, sum(revenue) AS revenue
         FROM team JOIN own ON own.employee_id = team.member GROUP BY leader)
SELECT e.employee_id, e.name, e.title, m.name AS manager_name, own.customers AS own_customers,
       CAST(own.revenue AS DECIMAL(38,2)) AS own_revenue, sums.size AS team_size,
       CAST(sums.customers AS BIGINT) AS team_customers, CAST(sums.revenue AS DECIMAL(38,2)) AS team_revenue
FROM employee e JOIN own USING (employee_id) JOIN sums ON sums.leader = e.employee_id
LEFT JOIN employee m ON m.employee_id = e.reports_to
"""
