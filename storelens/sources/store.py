"""The store's seven tables: declared schemas, loading, and snapshot writes.

A store is a digital music shop: customers, their invoices and invoice lines,
and a catalog of tracks, albums, artists and genres. Every table is read with
an explicit schema, so a file whose column has another type fails before any
analysis runs instead of producing silently converted numbers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


GENRE_SCHEMA = _schema(("genre_id", ID), ("name", TEXT))
ARTIST_SCHEMA = _schema(("artist_id", ID), ("name", TEXT))
ALBUM_SCHEMA = _schema(("album_id", ID), ("title", TEXT), ("artist_id", ID))
TRACK_SCHEMA = _schema(
    ("track_id", ID),
    ("name", TEXT),
    ("album_id", ID),
    ("media_type_id", ID),
    ("genre_id", ID),
    ("composer", TEXT),
    ("milliseconds", ID),
    ("bytes", ID),
    ("unit_price", MONEY),
)
CUSTOMER_SCHEMA = _schema(
    ("customer_id", ID),
    ("first_name", TEXT),
    ("last_name", TEXT),
    ("company", TEXT),
    ("address", TEXT),
    ("city", TEXT),
    ("state", TEXT),
    ("country", TEXT),
    ("postal_code", TEXT),
    ("phone", TEXT),
    ("fax", TEXT),
    ("email", TEXT),
    ("support_rep_id", ID),
)
INVOICE_SCHEMA = _schema(
    ("invoice_id", ID),
    ("customer_id", ID),
    ("invoice_date", T.TimestampNTZType()),
    ("billing_address", TEXT),
    ("billing_city", TEXT),
    ("billing_state", TEXT),
    ("billing_country", TEXT),
    ("billing_postal_code", TEXT),
    ("total", MONEY),
)
INVOICE_LINE_SCHEMA = _schema(
    ("invoice_line_id", ID),
    ("invoice_id", ID),
    ("track_id", ID),
    ("unit_price", MONEY),
    ("quantity", T.IntegerType()),
)
# Staff are read only by the analyses of sales teams.
EMPLOYEE_SCHEMA = _schema(("employee_id", ID), ("name", TEXT), ("title", TEXT), ("reports_to", ID))

# Store attribute -> (table name on storage, declared schema), in reading order.
TABLES: dict[str, tuple[str, T.StructType]] = {
    "genre": ("genre", GENRE_SCHEMA),
    "artist": ("artist", ARTIST_SCHEMA),
    "album": ("album", ALBUM_SCHEMA),
    "track": ("track", TRACK_SCHEMA),
    "customer": ("store_customer", CUSTOMER_SCHEMA),
    "invoice": ("invoice", INVOICE_SCHEMA),
    "invoice_line": ("invoice_line", INVOICE_LINE_SCHEMA),
}

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Store:
    """The seven tables of one consistent read, as lazy DataFrames."""

    genre: DataFrame
    artist: DataFrame
    album: DataFrame
    track: DataFrame
    customer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame

    def with_customer(self, customer: DataFrame) -> "Store":
        """The same store with another customer table, e.g. the cleaned one."""
        return replace(self, customer=customer)

    def tables(self) -> dict[str, DataFrame]:
        """Storage name -> DataFrame, in declared order."""
        return {TABLES[f.name][0]: getattr(self, f.name) for f in fields(self)}


def table_path(path: str, name: str) -> str:
    """Location of one table under a store folder (a file or a folder of parts)."""
    return f"{path.rstrip('/')}/{name}.parquet"


def _check_schema(stored: T.StructType, declared: T.StructType, where: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{where}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{where}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one table with its declared schema.

    The footer schema is compared with the declaration first (metadata only, no
    scan), so a missing table, a missing column or a column of another type is an
    error here rather than a wrong value later.
    """
    location = table_path(path, name)
    stored = spark.read.parquet(location).schema
    _check_schema(stored, schema, location)
    return spark.read.schema(schema).parquet(location)


def load_store(spark: SparkSession, path: str) -> Store:
    """Read the seven store tables found under `path`."""
    return Store(
        **{attr: read_table(spark, path, name, schema) for attr, (name, schema) in TABLES.items()}
    )


def store_row_counts(store: Store) -> DataFrame:
    """One row per table: its name and stored row count, repeats and NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in store.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Taken from the session's `spark.checkpoint.dir`; jobs never fall back to a
    machine-local temporary folder, which executors on other hosts cannot read.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table at `path` and return it read back.

    Tables are never changed in place: cleaning writes a new snapshot and leaves
    its input alone. Writing to an existing path replaces what is there.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
