"""JSON input: JSON Lines by default, or whole-file documents with ``multiline``.

A multi-line file whose top level is an array gives one row per element.  A file that does not parse gives one
row holding the file's whole text in the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.sources.storage import materialize


def read_json(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    schema: T.StructType | None = None,
    corrupt_column: str | None = None,
    **options,
) -> DataFrame:
    """Read JSON, inferring a nested schema unless one is declared.

    Fields absent from a declared schema are ignored and missing ones are null; a value of another JSON type
    read into a string field comes back as its JSON text.  With ``corrupt_column`` unparsable records are kept
    in that column (see :func:`read_json_permissive` for a read whose verdicts survive column pruning).
    """
    reader = spark.read.options(multiLine=multiline, mode="PERMISSIVE", **options)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
        if schema is not None and corrupt_column not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_permissive(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    schema: T.StructType | None = None,
    corrupt_column: str = "_corrupt_record",
    **options,
) -> DataFrame:
    """Read JSON keeping unparsable records in ``corrupt_column``, which is always present.

    Inference adds the corrupt column only when something is corrupt, so the inferred schema is extended with
    it and the input is parsed against that schema.  The parse is materialised in the shared checkpoint folder
    so that counts and selections of any columns agree on which records are corrupt.
    """
    if schema is None:
        inferred = read_json(spark, path, multiline=multiline, corrupt_column=corrupt_column, **options)
        schema = T.StructType([f for f in inferred.schema.fields if f.name != corrupt_column])
        if not schema.fields:
            # Nothing parsed anywhere: every record is corrupt, so the result is the raw text itself.
            text = spark.read.options(**options).text(path, wholetext=multiline)
            if not multiline:
                text = text.filter(F.trim("value") != "")
            return materialize(text.select(F.col("value").alias(corrupt_column)))
    raw = read_json(
        spark, path, multiline=multiline, schema=schema, corrupt_column=corrupt_column, **options
    )
    return materialize(raw)
