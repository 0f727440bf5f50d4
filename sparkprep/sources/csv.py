"""CSV input.

Defaults follow RFC 4180 rather than Spark's: quoted fields may span lines and an embedded quote is written
doubled, so ``escape`` is the quote character.  Multi-line parsing keeps each file in one task, so large inputs
should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.sources.storage import materialize

# An unquoted empty field is null; a quoted empty field is empty text.  Spark compares every field with
# ``nullValue`` after parsing, so the default "" would also null quoted empty fields; a NUL character is a token
# that never occurs in delimited text.
NO_NULL_TOKEN = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    multiline: bool = True,
    sep: str = ",",
    quote: str = '"',
    escape: str = '"',
    null_token: str | None = None,
    check_header: bool = True,
    corrupt_column: str | None = None,
    **options,
) -> DataFrame:
    """Read delimited text.

    Without ``schema`` every column is text named from the header.  With ``schema`` fields convert to the
    declared types (a field that does not convert is null) and, when ``check_header``, the header names must
    equal the schema's names, so a schema never binds to the wrong columns by position.  ``null_token`` names
    the unquoted text that means null; by default only an unquoted empty field is null.
    """
    reader = spark.read.options(
        header=header,
        multiLine=multiline,
        sep=sep,
        quote=quote,
        escape=escape,
        nullValue=NO_NULL_TOKEN if null_token is None else null_token,
        mode="PERMISSIVE",
        **options,
    )
    if schema is not None:
        if corrupt_column and corrupt_column not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.schema(schema).option("enforceSchema", not check_header)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def read_csv_permissive(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    corrupt_column: str = "_corrupt_record",
    **options,
) -> DataFrame:
    """Read CSV keeping malformed lines: their raw text lands in ``corrupt_column``, good lines leave it null.

    Spark's CSV parser only parses the columns a query needs, so a narrow query would miss lines that are
    malformed elsewhere.  The full parse is therefore materialised once (a checkpoint in the shared folder),
    and every later selection, count or split sees the same verdict for every line.
    """
    raw = read_csv(spark, path, schema=schema, corrupt_column=corrupt_column, **options)
    return materialize(raw)


def split_corrupt(df: DataFrame, corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """Good rows (corrupt column dropped) and bad rows (raw text only) of a permissive read."""
    good = df.filter(F.col(corrupt_column).isNull()).drop(corrupt_column)
    bad = df.filter(F.col(corrupt_column).isNotNull()).select(corrupt_column)
    return good, bad
