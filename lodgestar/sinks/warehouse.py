"""Publishing: replace warehouse tables with exactly the given rows.

Every writer replaces (never appends to) its target, so a rerun after a stop
at any point leaves the same content as one uninterrupted run, and an empty
frame leaves an empty table. Errors are raised, never swallowed. Writes run
in parallel, one file or one connection per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per JDBC insert batch.
JDBC_BATCH_ROWS = 50_000
STAR_ORDER = ("dim_listing", "dim_location", "dim_date", "fact_daily_revenue")


def quote_ident(name: str) -> str:
    """Quote a catalog identifier with backticks, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def empty_like(df: DataFrame) -> DataFrame:
    """Zero rows with the frame's schema, to create or reset a table's shape."""
    return df.limit(0)


def _database_location(spark: SparkSession, database: str) -> str:
    row = spark.sql(f"DESCRIBE DATABASE {quote_ident(database)}").where(F.col("info_name") == "Location").first()
    return row["info_value"].rstrip("/")


def create_database(spark: SparkSession, database: str) -> None:
    """Create the target database when absent; an existing one is left alone."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")


def _write_version(df: DataFrame, database: str, table: str) -> tuple[str, int]:
    """Write the rows to a folder of their own below the database; return it and the rows read back."""
    spark = df.sparkSession
    path = f"{_database_location(spark, database)}/{table}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path, spark.read.parquet(path).count()


def _point_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Make the table show the version in ``path``; with unchanged columns that is a single catalog change."""
    name = f"{quote_ident(database)}.{quote_ident(table)}"
    fields = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() != fields.simpleString():
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
    columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def replace_table(df: DataFrame, database: str, table: str) -> int:
    """Replace ``database.table`` with the frame's rows and columns; return the row count read back.

    Each version has a folder of its own and the table is pointed at it once it is complete, so readers
    and other writers never meet half-written files. Older versions stay until the warehouse's owner clears them.
    """
    path, rows = _write_version(df, database, table)
    _point_table(df.sparkSession, database, table, path)
    return rows


def publish_star_schema(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                        only: tuple[str, ...] | None = None) -> DataFrame:
    """Create the database if absent and replace the star tables, dimensions first and the fact last.

    All new versions are written before the first table changes, so bad input leaves every old table in place.
    ``only`` republishes a subset (in the same order). Returns one row per table written: table_name and
    rows_written, counted from the written version.
    """
    create_database(spark, database)
    names = [n for n in STAR_ORDER if n in tables and (only is None or n in only)]
    versions = {name: _write_version(tables[name], database, name) for name in names}
    for name, (path, _) in versions.items():
        _point_table(spark, database, name, path)
    return spark.createDataFrame([(name, rows) for name, (_, rows) in versions.items()],
                                 "table_name string, rows_written bigint")


def bulk_load(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace a large table through parallel file writes; one row with the rows loaded."""
    create_database(df.sparkSession, database)
    n = replace_table(df, database, table)
    return df.sparkSession.createDataFrame([(table, n)], "table_name string, rows_loaded bigint")


def _plain_number(name: str) -> F.Column:
    """A double as plain decimal text (no exponent) that reads back to the same value."""
    text = F.col(name).cast("double").cast("string")
    size = F.regexp_replace(text, "^-", "")
    mantissa = F.substring_index(size, "E", 1)
    whole = F.substring_index(mantissa, ".", 1)
    rest = F.regexp_replace(F.substring_index(mantissa, ".", -1), "0+$", "")
    power = F.substring_index(size, "E", -1).try_cast("int")
    large = F.concat(whole, F.rpad(rest, F.greatest(power, F.length(rest)), F.lit("0")))
    point = F.length(whole) + power
    large = F.when(F.length(rest) > power, F.concat(F.substring(large, F.lit(1), point), F.lit("."),
                                                    F.substring(large, point + 1, F.length(rest)))).otherwise(large)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, rest)
    plain = (F.when(~F.contains(size, F.lit("E")), F.regexp_replace(size, "\\.0$", ""))
             .when(power < 0, small).otherwise(large))
    return F.concat(F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit("")), plain)


def csv_export(df: DataFrame, folder: str) -> None:
    """Write headerless, comma-separated CSV files into ``folder`` for a bulk loader.

    Null is an empty unquoted field; doubles are written in plain decimal form
    (no exponent); columns keep the frame's order.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(_plain_number(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    (df.select(*cols).write.mode("overwrite")
     .option("header", "false").option("sep", ",").option("nullValue", "").option("emptyValue", '""')
     .option("escape", '"').option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))


def read_csv_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`csv_export` back with the given schema."""
    return (spark.read.schema(schema).option("header", "false").option("nullValue", "")
            .option("escape", '"').option("mode", "FAILFAST").csv(folder))


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_rows: int = JDBC_BATCH_ROWS, num_partitions: int | None = None) -> DataFrame:
    """Replace a JDBC table with the frame's rows, inserting in batches of ``batch_rows``.

    The caller supplies the URL and connection properties (user, password,
    driver); none are built in. Each task writes its partition over its own
    connection; ``num_partitions`` caps concurrent connections. Returns the
    table as read back.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_rows)
    w = df if num_partitions is None else df.coalesce(num_partitions)
    w.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=props)
    return df.sparkSession.read.jdbc(url, table, properties=dict(properties or {}))
