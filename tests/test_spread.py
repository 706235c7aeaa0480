"""Large tables are dealt out over tasks by their row count, and results stay the same."""

from __future__ import annotations

import re

import pytest
from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark

from storelens.operators import spread
from storelens.operators.pairs import count_pairs
from storelens.plans import affinity, baskets, customers, integrity
from storelens.streaming import jobs


def test_tasks_grow_with_the_table(spark):
    table = spark.range(1000)
    assert spread.spread(table, spread.SMALL_TABLE, "id") is table
    for times in (20, 40):
        assert spread.spread(table, times * spread.ROWS_PER_TASK, "id").rdd.getNumPartitions() == times


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (affinity.genre_affinity_job, affinity.GENRE_AFFINITY_SQL),
        (affinity.artist_copurchase_edges_job, affinity.ARTIST_COPURCHASE_EDGES_SQL),
        (integrity.ingest_invoice_lines_job, integrity.INGEST_INVOICE_LINES_SQL),
    ],
)
def test_results_of_large_tables(spark, sf001, monkeypatch, job, sql):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(spread, "SMALL_TABLE", 10)
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck(sf001), sql))


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (baskets.next_genre_job, "customer_id"),
        (jobs.stream_genre_sales_by_country, "invoice_id"),
        (customers.top_track_per_customer_job, "customer_id"),
        (customers.multi_genre_customers_job, "customer_id"),
    ],
)
def test_tasks_of_large_tables(spark, sf001, monkeypatch, capsys, job, key):
    small = rows_of_spark(job(spark, sf001))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(spread, "SMALL_TABLE", 10)
    large = job(spark, sf001)
    large.explain()
    assert re.search(rf"hashpartitioning\({key}#\d+L?, \d+\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert_same_rows(rows_of_spark(large), small)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (affinity.artist_affinity_job, affinity.ARTIST_AFFINITY_SQL),
        (affinity.album_affinity_job, affinity.ALBUM_AFFINITY_SQL),
    ],
)
def test_pairs_of_names_are_moved_as_numbers(spark, sf001, monkeypatch, job, sql):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(spread, "SMALL_TABLE", 10)
    pairs = job(spark, sf001)
    assert re.search(r"hashpartitioning\(number1#\d+L, number2#\d+L, \d+\)", pairs._jdf.queryExecution().toString())
    assert_same_rows(rows_of_spark(pairs), rows_of_duck(duck(sf001), sql))


@pytest.mark.parametrize("job", [affinity.artist_copurchase_edges_job, affinity.artist_graph_components_job])
def test_tasks_that_sum_pairs(spark, sf001, monkeypatch, job):
    """Pairs are counted in the parts where they arise, then summed in as many tasks."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(spread, "SMALL_TABLE", 10)
    counted, tasks = [], spread.tasks_for(spark.read.parquet(f"{sf001}/invoice_line.parquet").count())
    monkeypatch.setattr(affinity, "count_pairs", lambda *args: counted.append(count_pairs(*args)) or counted[-1])
    job(spark, sf001)
    plan = counted[0]._jdf.queryExecution().toString()
    assert re.search(rf"hashpartitioning\(artist1#\d+L, artist2#\d+L, {tasks}\), REPARTITION_BY_NUM", plan)
    assert len(re.findall(r"Exchange", plan.split("== Physical Plan ==")[1].split("SortMergeJoin [part")[0])) == 1
