"""Column functions for values: missing tokens, decimal parsing, staff counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locus import config

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, surrounding white space allowed.
DECIMAL_PATTERN = r"^(?U)\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_decimal(c: Column | str) -> Column:
    """The value as a double when the text reads as a decimal number, else null."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), F.regexp_replace(s, r"(?U)\s", "").try_cast("double"))


def reads_as_decimal(c: Column | str) -> Column:
    """True when the text reads as a decimal number; null for null input."""
    return _col(c).rlike(DECIMAL_PATTERN)


def whole_number_or_zero(c: Column | str) -> Column:
    """Free-text count to a whole number: decimals truncated toward zero, junk and blanks 0."""
    return F.coalesce(read_decimal(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_text_nulls(df: DataFrame, tokens: tuple[str, ...] = config.MISSING_TOKENS) -> DataFrame:
    """Export form of missing text: null and the missing tokens become '' in text columns.

    Other values and all numeric columns are kept as they are; names and
    column order are kept. Applying it twice changes nothing.
    """
    text = set(text_columns(df))
    return df.select(
        *[
            (F.when(F.col(c).isNull() | F.col(c).isin(list(tokens)), F.lit("")).otherwise(F.col(c)).alias(c))
            if c in text
            else F.col(c)
            for c in df.columns
        ]
    )


def null_missing_tokens(df: DataFrame, tokens: tuple[str, ...] = ("",) + config.MISSING_TOKENS) -> DataFrame:
    """Scan form of missing text: '' and the missing tokens become null in text columns."""
    text = set(text_columns(df))
    return df.select(
        *[
            (F.when(F.col(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c))
            if c in text
            else F.col(c)
            for c in df.columns
        ]
    )


def coerce_staff_counts(df: DataFrame, columns: tuple[str, ...] = config.STAFF_COLUMNS) -> DataFrame:
    """Turn the listed free-text count columns that are present into whole numbers."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: whole_number_or_zero(c) for c in present})
