"""Managed tables in the session catalog, stored at an explicit location.

Tables are written as external tables at a location the caller chooses (a shared folder), so a table can be
read back by path from any session, and a folder left by an earlier session never blocks a new write.  The
format defaults to Parquet; a table format such as Delta can be passed through when its connector is on the
classpath.  A Parquet overwrite is neither atomic nor isolated: readers running during the write may see a
partial table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.sources.storage import materialize


class SchemaConflictError(ValueError):
    """A column exists in the table and in the new rows with different types."""


def _quote_ident(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(
    spark: SparkSession, namespace: str, comment: str | None = None, location: str | None = None
) -> None:
    """Create the namespace if missing, at ``location`` when given, and set its comment when given."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {_quote_ident(namespace)}"
    if location is not None:
        sql += f" LOCATION {_quote_text(location)}"
    spark.sql(sql)
    if comment is not None:
        spark.sql(f"COMMENT ON NAMESPACE {_quote_ident(namespace)} IS {_quote_text(comment)}")


def existing_schema(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table's earlier version: from the catalog, else from files already at ``location``."""
    if spark.catalog.tableExists(name):
        return spark.table(name).schema
    try:
        return spark.read.format(fmt).load(location).schema
    except AnalysisException:
        return None


def align_to_earlier(df: DataFrame, earlier: T.StructType | None) -> DataFrame:
    """The new columns, then every earlier column the new rows lack, null-filled with its earlier type.

    Names compare case-insensitively, as Spark resolves them, and types whether or not they allow nulls.  A column present on both sides with different
    types raises :class:`SchemaConflictError` instead of being silently cast.
    """
    if earlier is None:
        return df
    new = {f.name.lower(): f for f in df.schema.fields}
    extra = []
    for f in earlier.fields:
        mine = new.get(f.name.lower())
        if mine is None:
            extra.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif mine.dataType.simpleString().lower() != f.dataType.simpleString().lower():
            raise SchemaConflictError(
                f"column {f.name!r} is {f.dataType.simpleString()} in the table "
                f"but {mine.dataType.simpleString()} in the new rows"
            )
    return df.select(*[F.col(f"`{c}`") for c in df.columns], *extra)


def save_table(
    df: DataFrame,
    name: str,
    location: str,
    fmt: str = "parquet",
    merge_schema: bool = True,
    namespace_location: str | None = None,
) -> None:
    """Publish ``df`` as table ``name`` (``namespace.table``), replacing its rows.

    The namespace is created if missing.  With ``merge_schema`` the table keeps every column of its earlier
    version that ``df`` lacks (null in the new rows), like an overwrite with schema merging.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0], location=namespace_location)
    out = align_to_earlier(df, existing_schema(spark, name, location, fmt)) if merge_schema else df
    out.write.format(fmt).mode("overwrite").option("path", location).saveAsTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table, from ``DESCRIBE TABLE EXTENDED``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(name)}").filter(
        F.col("col_name") == "Location"
    )
    return rows.first()["data_type"]


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table's files directly from its storage location."""
    return spark.read.format(fmt).load(path)


def replace_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str = "parquet",
    namespace_comment: str | None = None,
    namespace_location: str | None = None,
) -> None:
    """Drop the table if present and create it empty from a declared schema, in a (commented) namespace."""
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0], namespace_comment, namespace_location)
    spark.sql(f"DROP TABLE IF EXISTS {_quote_ident(name)}")
    cols = ", ".join(f"{_quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {_quote_ident(name)} ({cols}) USING {fmt} LOCATION {_quote_text(location)}"
    )


def load_table(df: DataFrame, name: str, overwrite: bool = True) -> None:
    """Insert rows into an existing table, matching columns by name and converting to the declared types.

    With ``overwrite`` the table holds exactly these rows afterwards, whatever its folder held before.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    aligned = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields])
    aligned.write.insertInto(name, overwrite=overwrite)


def upsert_table(df: DataFrame, name: str, key: str, fmt: str = "parquet") -> None:
    """Apply delivered rows to a table: each replaces the row with its ``key``, or is added if there is none.

    Rows that were not delivered stay.  Of delivered rows with equal keys one is applied; applying the same delivery
    again changes nothing.  The table's rows are copied to the checkpoint folder before they are overwritten.
    """
    spark = df.sparkSession
    location = table_location(spark, name)
    current = materialize(read_table_path(spark, location, fmt))
    delivered = df.select(*current.columns).dropDuplicates([key])
    kept = current.join(delivered.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    save_table(kept.unionByName(delivered), name, location, fmt)


def write_partitions(df: DataFrame, location: str, partition: str) -> None:
    """Write ``df`` as Parquet with a folder for each value of ``partition`` (null included).

    Of a table that is there already, only the partitions that ``df`` has rows for are replaced.
    """
    # Rows of one value meet in few files, and large values are still split among tasks.
    df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition).parquet(location)


def read_partitions(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The table that ``write_partitions`` wrote, with its columns and types as in ``schema``."""
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())


def add_to_partitions(df: DataFrame, location: str, key: str, partition: str) -> None:
    """Add those rows of ``df`` whose ``key`` the table doesn't hold yet, rewriting only the partitions that gain rows.

    ``df`` has one row for each key.  Adding the same rows again changes no file.  What is rewritten lies in the checkpoint
    folder first, as its partitions are read before they are replaced.
    """
    stored = read_partitions(df.sparkSession, location, df.schema)
    known = stored.select(F.col(key).alias("_key"))
    new = materialize(df.join(known, F.col(key).eqNullSafe(F.col("_key")), "left_anti"))
    if new.isEmpty():
        return
    gaining = new.select(F.col(partition).alias("_part")).distinct()
    kept = stored.join(gaining, F.col(partition).eqNullSafe(F.col("_part")), "left_semi")
    write_partitions(materialize(kept.unionByName(new)), location, partition)
