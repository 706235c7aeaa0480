"""Co-purchase affinity: what is bought together on one invoice.

Genre, artist-name and album-title pairs that share the most invoices, the full
weighted artist co-purchase graph, frequently co-bought track pairs, and the
connected components of the artist graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.communities import find_communities
from storelens.operators.components import connected_components
from storelens.operators.pairs import count_pairs, top_pairs
from storelens.operators.spread import in_parts, lookup, tasks_for
from storelens.plans.facts import label_numbers
from storelens.sources import Store, load_store


def _top_label_pairs(store: Store, label: str, names: tuple[str, str], n: int, sold: DataFrame | None) -> DataFrame:
    """The n pairs of labels on the most existing invoices together, labels joined inner.

    Baskets and pairs hold numbers for the labels, as most pairs of a large table differ
    and are all moved. Only the leading pairs, with all that tie with the last of them,
    get their labels back. `sold` are the store's `sold_lines`, if at hand.
    """
    tasks = tasks_for(store.invoice_line.count())
    numbers = label_numbers(store, label)
    if sold is None:
        numbered = lookup(numbers.select("track_id", "number"), store.track.count())
        items = store.invoice_line.select("invoice_id", "track_id").join(numbered, "track_id").select("invoice_id", "number")
        # Both sides are dealt out by invoice, which the pairing of each basket goes on with.
        invoices = in_parts(store.invoice.select("invoice_id"), tasks, "invoice_id").distinct()
        rows = in_parts(items, tasks, "invoice_id").join(invoices, ["part", "invoice_id"])
    else:
        rows = sold.filter(F.col(label).isNotNull()).select("part", "invoice_id", F.col(label).alias("number"))
    count = "times_bought_together"
    counts = count_pairs(rows, "invoice_id", "number", ("number1", "number2"), count, tasks=tasks)
    highest = counts.select(count).orderBy(F.desc(count)).limit(n).distinct()
    leading = counts.join(F.broadcast(highest), count)
    labels = numbers.select("number", label).distinct()
    for side in ("1", "2"):
        leading = leading.join(labels.toDF(f"number{side}", f"label{side}"), f"number{side}")
    first, second = names
    pairs = leading.select(F.least("label1", "label2").alias(first), F.greatest("label1", "label2").alias(second), count)
    return top_pairs(pairs, n, names, count)


def genre_affinity(store: Store, n: int = 20, sold: DataFrame | None = None) -> DataFrame:
    """The n genre-name pairs bought together on the most invoices."""
    return _top_label_pairs(store, "genre_name", ("genre1", "genre2"), n, sold)


def genre_affinity_job(spark: SparkSession, path: str) -> DataFrame:
    """Twenty genre pairs most often on one invoice."""
    return genre_affinity(load_store(spark, path))


def artist_affinity(store: Store, n: int = 20, sold: DataFrame | None = None) -> DataFrame:
    """The n artist-name pairs bought together on the most invoices (namesakes merge)."""
    return _top_label_pairs(store, "artist_name", ("artist1", "artist2"), n, sold)


def artist_affinity_job(spark: SparkSession, path: str) -> DataFrame:
    """Twenty artist-name pairs most often on one invoice."""
    return artist_affinity(load_store(spark, path))


def album_affinity(store: Store, n: int = 20, sold: DataFrame | None = None) -> DataFrame:
    """The n album-title pairs bought together on the most invoices (titles merge)."""
    return _top_label_pairs(store, "album_title", ("album1", "album2"), n, sold)


def album_affinity_job(spark: SparkSession, path: str) -> DataFrame:
    """Twenty album-title pairs most often on one invoice."""
    return album_affinity(load_store(spark, path))


def _affinity_sql(label_sql: str, joins: str, names: tuple[str, str]) -> str:
    a, b = names
    return f"""
WITH b AS (SELECT DISTINCT il.invoice_id, {label_sql} AS label
           FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
           JOIN track t ON il.track_id = t.track_id {joins})
SELECT x.label AS {a}, y.label AS {b}, count(*) AS times_bought_together
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.label < y.label
GROUP BY 1, 2
ORDER BY times_bought_together DESC, {a}, {b}
LIMIT 20
"""


GENRE_AFFINITY_SQL = _affinity_sql("g.name", "JOIN genre g ON t.genre_id = g.genre_id", ("genre1", "genre2"))
ARTIST_AFFINITY_SQL = _affinity_sql(
    "ar.name",
    "JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id",
    ("artist1", "artist2"),
)
ALBUM_AFFINITY_SQL = _affinity_sql("al.title", "JOIN album al ON t.album_id = al.album_id", ("album1", "album2"))

# ---------------------------------------------------------------------------
# artist graph


def _artist_items(store: Store) -> DataFrame:
    """(invoice_id, artist_id) over invoice_line, track and album (inner)."""
    artists = store.track.select("track_id", "album_id").join(
        store.album.select("album_id", "artist_id"), "album_id"
    )
    items = store.invoice_line.select("invoice_id", "track_id").join(lookup(artists, store.track.count()), "track_id")
    return items.select("invoice_id", "artist_id")


def artist_copurchase_edges(store: Store, min_invoices: int = 1) -> DataFrame:
    """Every artist-id pair sharing an invoice, with the number of shared invoices."""
    tasks = tasks_for(store.invoice_line.count())
    baskets = in_parts(_artist_items(store), tasks, "invoice_id")
    return count_pairs(baskets, "invoice_id", "artist_id", ("artist1", "artist2"), "shared_invoices", min_invoices, tasks)


def artist_copurchase_edges_job(spark: SparkSession, path: str) -> DataFrame:
    """The full weighted artist co-purchase graph."""
    return artist_copurchase_edges(load_store(spark, path))


ARTIST_COPURCHASE_EDGES_SQL = """
WITH b AS (SELECT DISTINCT il.invoice_id, al.artist_id
           FROM invoice_line il JOIN track t ON il.track_id = t.track_id
           JOIN album al ON t.album_id = al.album_id)
SELECT x.artist_id AS artist1, y.artist_id AS artist2, count(*) AS shared_invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.artist_id < y.artist_id
GROUP BY 1, 2
"""


def track_copurchase_pairs(store: Store, min_invoices: int = 2) -> DataFrame:
    """Track pairs on at least `min_invoices` invoices together (frequently bought together)."""
    tasks = tasks_for(store.invoice_line.count())
    baskets = in_parts(store.invoice_line.select("invoice_id", "track_id"), tasks, "invoice_id")
    return count_pairs(baskets, "invoice_id", "track_id", ("track1", "track2"), "shared_invoices", min_invoices, tasks)


def track_copurchase_pairs_job(spark: SparkSession, path: str) -> DataFrame:
    """Track pairs sharing at least two invoices."""
    return track_copurchase_pairs(load_store(spark, path))


TRACK_COPURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT invoice_id, track_id FROM invoice_line)
SELECT x.track_id AS track1, y.track_id AS track2, count(*) AS shared_invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.track_id < y.track_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def artist_graph_components(store: Store, min_invoices: int = 2) -> DataFrame:
    """Connected components of artists linked by at least `min_invoices` shared invoices.

    Nodes are all artist ids reached by an invoice line; an artist with no strong
    link is its own component. component_id is the smallest artist id in the
    component and component_size its number of nodes.
    """
    nodes = _artist_items(store).select(F.col("artist_id").alias("id")).distinct()
    edges = artist_copurchase_edges(store, min_invoices).select(
        F.col("artist1").alias("src"), F.col("artist2").alias("dst")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


def artist_graph_components_job(spark: SparkSession, path: str) -> DataFrame:
    """Artist communities in the co-purchase graph (links of two or more shared invoices)."""
    return artist_graph_components(load_store(spark, path))


ARTIST_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT il.invoice_id, al.artist_id
           FROM invoice_line il JOIN track t ON il.track_id = t.track_id
           JOIN album al ON t.album_id = al.album_id),
e AS (SELECT x.artist_id AS a, y.artist_id AS c
      FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.artist_id <> y.artist_id
      GROUP BY 1, 2 HAVING count(*) >= 2),
reach(a, c) AS (SELECT DISTINCT artist_id, artist_id FROM b
                UNION SELECT reach.a, e.c FROM reach JOIN e ON reach.c = e.a),
comp AS (SELECT a AS artist_id, min(c) AS component_id FROM reach GROUP BY a)
SELECT artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""


def artist_communities(store: Store) -> DataFrame:
    """Groups of artists bought together more than chance would explain.

    Nodes are all artist ids reached by an invoice line, links the invoices that two share.
    community_id is the smallest artist id in the community and community_size its number
    of artists; an artist without links is alone.
    """
    nodes = _artist_items(store).select(F.col("artist_id").alias("id")).distinct()
    edges = artist_copurchase_edges(store).toDF("src", "dst", "weight")
    groups = find_communities(nodes, edges).checkpoint()
    sizes = groups.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return groups.join(sizes, "community").select(
        F.col("id").alias("artist_id"), F.col("community").alias("community_id"), "community_size"
    )


def artist_communities_job(spark: SparkSession, path: str) -> DataFrame:
    """Artist communities by modularity of the co-purchase graph."""
    return artist_communities(load_store(spark, path))
