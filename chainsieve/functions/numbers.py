"""Numeric parsing and arithmetic for untrusted input. These expressions never raise, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Stricter than Spark's casts, which also accept hex floats, type suffixes, tabs and literals such as "inf".
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.nanvl(number + number * 0.0, F.lit(None))


def finite_number(text: Column) -> Column:
    """Parse a finite double, or return null. Allows a sign, fraction, exponent and surrounding spaces."""
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double"))


def whole_number(text: Column, kind: DataType | str = "bigint") -> Column:
    """Parse ASCII digits as type ``kind``, allowing a sign and surrounding spaces; null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(kind)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null if the denominator is zero or either operand is null."""
    return F.try_divide(numerator, denominator)


def sum_or_zero(amount: Column) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def hash_to_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to [0, 1), so sampling is deterministic regardless of retries or row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
