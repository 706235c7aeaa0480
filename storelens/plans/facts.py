"""Building blocks shared by the analyses.

Two ideas keep the plans cheap at scale:

* Aggregate before joining. The line table is by far the largest and one track
  can sit on a tenth of its rows. Analyses first reduce lines to one row per
  track (or per invoice, or per customer) with map-side partial aggregation,
  which absorbs hot keys, and only then join the catalog dimensions. The
  dimension joins then run at catalog size. Where sums per track would hardly be
  fewer than the lines, lines get their labels first (`labelled_lines`).
* Join exactly the tables an analysis names. A track without album drops out of
  an analysis that joins album but stays in one that does not; one shared wide
  table would change results.

Money measures: "header" sums invoice.total over joined line rows, so an
invoice's total counts once per line (the historical measure, which inflates
revenue); "line" sums unit_price * quantity, the true line revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import line_amount
from storelens.operators.quality import clean_customer_rows
from storelens.operators.spread import in_parts, lookup, spread, tasks_for
from storelens.sources import Store

MEASURES = ("header", "line")
LABELS = ("genre_name", "artist_name", "album_title")


def check_measure(measure: str) -> None:
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")


def measure_value(measure: str) -> Column:
    """Per joined line row: the invoice total ("header") or the line amount ("line")."""
    check_measure(measure)
    return F.col("total") if measure == "header" else line_amount()


def cleaned(store: Store) -> Store:
    """The store whose customer table has been cleaned (defaults filled, repeats removed)."""
    return store.with_customer(clean_customer_rows(store.customer))


def lines_with_invoice(store: Store, invoice_cols: Sequence[str], invoices: DataFrame | None = None) -> DataFrame:
    """invoice_line inner-joined to invoice on invoice_id, with the named invoice columns.

    Every line row is kept, repeats included. `invoices` may be a filtered invoice
    table (e.g. one market), in which case only its lines remain.
    """
    inv = (store.invoice if invoices is None else invoices).select("invoice_id", *invoice_cols)
    lines = store.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    return spread(lines, store.invoice_line.count(), "invoice_id").join(inv, "invoice_id")


def track_labels(
    store: Store,
    album: bool = True,
    artist: bool = True,
    genre: bool = True,
) -> DataFrame:
    """One row per track with the names an analysis groups by.

    Inner joins only: a track without album (or genre) drops out of analyses that
    join album (or genre). Columns: track_id, track_name, and as requested
    album_id, album_title, artist_id, artist_name, genre_id, genre_name.
    """
    cols = [F.col("track_id"), F.col("name").alias("track_name")]
    if album:
        cols.append(F.col("album_id"))
    if genre:
        cols.append(F.col("genre_id"))
    out = store.track.select(*cols)
    if album:
        albums = store.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
        out = out.join(albums, "album_id")
        if artist:
            artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
            out = out.join(artists, "artist_id")
    if genre:
        genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
        out = out.join(genres, "genre_id")
    return out


def labelled_lines(store: Store, labels: DataFrame, *columns: str) -> DataFrame:
    """Lines of the tracks in `labels`, with its other columns and the lines' `columns`, dealt out by invoice.

    `labels` has one row per `track_id`. Joins and groupings by invoice_id that follow stay
    in the same tasks, whose size doesn't grow with the table.
    """
    lines = store.invoice_line.select("invoice_id", "track_id", *columns)
    labelled = lines.join(lookup(labels, store.track.count()), "track_id").drop("track_id")
    return spread(labelled, store.invoice_line.count(), "invoice_id")


def label_numbers(store: Store, label: str) -> DataFrame:
    """Each track with its `number`, the smallest id of a track with the same label, and the label itself.

    `label` is genre_name, artist_name or album_title; tracks without one are left out.
    """
    tables = {"album": label != "genre_name", "artist": label == "artist_name", "genre": label == "genre_name"}
    labels = track_labels(store, **tables).select("track_id", label)
    return labels.join(labels.groupBy(label).agg(F.min("track_id").alias("number")), label)


def sold_lines(store: Store) -> DataFrame:
    """Lines of existing invoices and tracks with what the analyses of a whole run take from both.

    Names are given by their `label_numbers`, in columns called as the labels. Lines are
    dealt out by invoice over tasks of bounded size, numbered by `part`. A run that keeps
    this table moves its lines once instead of once for each analysis.
    """
    tasks = tasks_for(store.invoice_line.count())
    tracks = store.track.select("track_id", "genre_id")
    for label in LABELS:
        tracks = tracks.join(label_numbers(store, label).select("track_id", F.col("number").alias(label)), "track_id", "left")
    lines = store.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    lines = lines.join(lookup(tracks, store.track.count()), "track_id")
    invoices = store.invoice.select("invoice_id", "customer_id", "billing_country", "total")
    return in_parts(lines, tasks, "invoice_id").join(in_parts(invoices, tasks, "invoice_id"), ["part", "invoice_id"])


def invoice_line_summary(lines: DataFrame, rows: int) -> DataFrame:
    """Per invoice_id: line rows, units and line revenue over the given line rows, about `rows`.

    The result is hash-partitioned by invoice_id, so a following join with
    invoice on invoice_id reuses that partitioning instead of shuffling the
    summary again.
    """
    return spread(lines, rows, "invoice_id").groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_amount()).alias("line_revenue"),
    )


def best_ties(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose `value` is the highest in their group, ties kept (dense rank 1).

    NULL values rank last, so a group whose values are all NULL keeps all of them;
    NULL group keys form their own group. A window max per group over `df`, which
    callers pass already aggregated (one row per artist or genre of a group), so
    the window sorts aggregate rows, never line rows, and `df` is computed once.
    """
    best = F.max(value).over(Window.partitionBy(*group))
    return df.withColumn("_best", best).filter(F.col(value).eqNullSafe(F.col("_best"))).drop("_best")
