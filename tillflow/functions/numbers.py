"""Strict numeric parsing, plus sum and ratio helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tillflow.schemas import LONG, MONEY, MONEY_TOTAL, TEXT

_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,14}(\.[0-9]{1,2})?\z"


def to_integer(text: Column) -> Column:
    """Parse up to 18 ASCII digits with an optional minus sign as a bigint; null otherwise."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))


def to_amount(text: Column) -> Column:
    """Parse up to 14 integer and 2 fractional digits with an optional minus sign as `MONEY`; null otherwise."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, enforcing the strict integer and amount formats; null if invalid."""
    if isinstance(data_type, IntegralType):
        text = to_integer(text)
    elif isinstance(data_type, DecimalType):
        text = to_amount(text)
    return text if data_type in (TEXT, LONG, MONEY) else text.try_cast(data_type)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(amount).cast(MONEY_TOTAL)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null when the denominator is 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
