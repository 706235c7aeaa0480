"""Win-back offers: what to offer customers who stopped buying.

The albums of every genre are numbered once, best seller first. What a customer owns
of a genre is then a set of numbers, and the best album they don't have is the first
number missing from it. No customer is ever joined with all albums of a genre.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import line_amount, months_before
from storelens.plans.facts import cleaned
from storelens.plans.sqltext import CLEANED_CUSTOMERS
from storelens.sources import Store, load_store

OFFERS_AS_OF = dt.date(2021, 1, 1)


def _numbered_albums(store: Store, catalog: DataFrame) -> DataFrame:
    """Albums of each genre by their sales in it: `genre_id`, `album_id` and `place` from 1.

    Lines are summed per track before they meet the catalog.
    """
    known = store.invoice_line.join(store.invoice.select("invoice_id"), "invoice_id", "left_semi")
    sales = known.groupBy("track_id").agg(F.sum(line_amount()).alias("sales")).join(catalog, "track_id")
    best = Window.partitionBy("genre_id").orderBy(F.desc("sales"), "album_id")
    return sales.groupBy("genre_id", "album_id").agg(F.sum("sales").alias("sales")).select(
        "genre_id", "album_id", F.row_number().over(best).alias("place")
    )


def win_back_offers(store: Store, as_of: dt.date | None = None, months: int = 3) -> DataFrame:
    """For every inactive customer, the favourite genre and its best-selling album that they don't have.

    Inactive are customers of `store` whose last invoice is before `as_of` minus
    `months`. The favourite genre is the one they spent most on (ties: lowest id). An
    album counts as owned if any of its tracks was bought, whatever its genre. Customers
    without such sales have no genre or album; those who own every album of their genre
    have no album.
    """
    last = store.invoice.groupBy("customer_id").agg(F.max("invoice_date").alias("last_at"))
    inactive = last.filter(F.col("last_at") < months_before(as_of, months)).join(
        store.customer.select("customer_id", "email"), "customer_id"
    )
    tracks = store.track.select("track_id", "album_id", "genre_id")
    catalog = tracks.join(store.album.select("album_id"), "album_id", "left_semi").join(
        store.genre.select("genre_id"), "genre_id", "left_semi"
    )
    invoices = store.invoice.select("invoice_id", "customer_id").join(inactive.select("customer_id"), "customer_id", "left_semi")
    # One row per customer and track, from which both the favourite genre and the owned albums follow.
    bought = (
        store.invoice_line.join(invoices, "invoice_id").groupBy("customer_id", "track_id").agg(F.sum(line_amount()).alias("spent"))
    )
    per_genre = bought.join(catalog, "track_id").groupBy("customer_id", "genre_id").agg(F.sum("spent").alias("spent"))
    favourite = per_genre.groupBy("customer_id").agg(F.max_by("genre_id", F.struct("spent", -F.col("genre_id"))).alias("genre_id"))
    numbered = _numbered_albums(store, catalog)
    owned = (
        bought.join(tracks.select("track_id", "album_id"), "track_id")
        .select("customer_id", "album_id")
        .distinct()
        .join(favourite, "customer_id")
        .join(numbered, ["genre_id", "album_id"])
    )
    # Owned places run on without a gap as long as each equals its own rank among them.
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    without_gap = owned.select("customer_id", (F.col("place") == rank).cast("int").alias("in_row"))
    missing = without_gap.groupBy("customer_id").agg((F.sum("in_row") + 1).cast("int").alias("place"))
    albums = store.album.select("album_id", F.col("title").alias("album_title"), "artist_id").join(
        store.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    return (
        inactive.join(favourite, "customer_id", "left")
        .join(missing, "customer_id", "left")
        .join(numbered, ["genre_id", "place"], "left")
        .join(albums, "album_id", "left")
        .join(store.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id", "left")
        .select("customer_id", "email", "genre_name", "album_id", "album_title", "artist_name")
    )


def win_back_offers_job(spark: SparkSession, path: str) -> DataFrame:
    """Offers to customers silent for three months before 2021-01-01."""
    return win_back_offers(cleaned(load_store(spark, path)), as_of=OFFERS_AS_OF)


WIN_BACK_OFFERS_SQL = f"""
WITH {CLEANED_CUSTOMERS},
silent AS (SELECT c.customer_id, c.email FROM cleaned c JOIN invoice i USING (customer_id)
           GROUP BY ALL HAVING max(i.invoice_date) < TIMESTAMP '2020-10-01 00:00:00'),
sold AS (SELECT i.customer_id, t.genre_id, t.album_id, il.unit_price * il.quantity AS amount
         FROM invoice_line il JOIN invoice i USING (invoice_id) JOIN track t USING (track_id)
         JOIN album a USING (album_id) JOIN genre g USING (genre_id)),
likes AS (SELECT customer_id, genre_id FROM sold GROUP BY customer_id, genre_id
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, genre_id) = 1),
hits AS (SELECT genre_id, album_id, sum(amount) AS sales FROM sold GROUP BY ALL),
has AS (SELECT DISTINCT i.customer_id, t.album_id FROM invoice_line il JOIN invoice i USING (invoice_id)
        JOIN track t USING (track_id) WHERE t.album_id IS NOT NULL),
offers AS (SELECT l.customer_id, h.album_id FROM silent JOIN likes l USING (customer_id) JOIN hits h USING (genre_id)
           WHERE NOT EXISTS (SELECT 1 FROM has WHERE has.customer_id = l.customer_id AND has.album_id = h.album_id)
           QUALIFY row_number() OVER (PARTITION BY l.customer_id ORDER BY h.sales DESC, h.album_id) = 1)
SELECT s.customer_id, s.email, g.name AS genre_name, o.album_id, a.title AS album_title, r.name AS artist_name
FROM silent s LEFT JOIN likes USING (customer_id) LEFT JOIN genre g USING (genre_id)
LEFT JOIN offers o ON o.customer_id = s.customer_id LEFT JOIN album a ON a.album_id = o.album_id
LEFT JOIN artist r ON r.artist_id = a.artist_id
"""
