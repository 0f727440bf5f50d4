"""Safe conversions from delivered text to typed values: bad text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkprep.functions.util import as_column

# Plain decimal text: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Plain integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def decimal_value(col) -> Column:
    """Double value of decimal text such as '872' or '872.50'; '', 'n/a', 'NaN', '1e5' and null give null."""
    c = as_column(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def integer_value(col, type_: str = "bigint") -> Column:
    """Integer value of integer text; anything else (including overflow) gives null."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_))


def null_token(col, token: str = "null") -> Column:
    """Treat one exact sentinel text as null (case-sensitive, untrimmed)."""
    return F.nullif(as_column(col), F.lit(token))


def cast_columns(df, types: dict[str, str], safe: bool = True):
    """Convert the named columns in place; with ``safe`` a value that does not convert becomes null."""
    exprs = {
        name: (F.col(name).try_cast(t) if safe else F.col(name).cast(t)) for name, t in types.items()
    }
    return df.withColumns(exprs)
