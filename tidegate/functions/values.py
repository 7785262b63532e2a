"""Column expressions for cleaning numbers and text, exact sums and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    nullif,
    rtrim,
    struct,
    when,
)

ColumnOrName = Column | str

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluated once. A plain projection would be inlined into each filter that uses them."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark evaluates `NaN > 0` as true."""
    return when(F.abs(value) < float("inf"), column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null. AIS sends 0 for 'unknown'."""
    value = column(value)
    return when((value > 0) & (value < float("inf")), value)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null. Unlike a cast, this rejects padding and fractions."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. Unlike a cast, this rejects padding, 'NaN' and '1.5f'."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def strip_ais_padding(text: ColumnOrName) -> Column:
    """Strip trailing '@' and space padding from AIS text. Returns null if the result is empty."""
    return nullif(rtrim(text, lit("@ ")), lit(""))


def sort_key(non_null_cols: Sequence[str], nullable_cols: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by the given columns in order, ascending with nulls last.

    Its `min` or `max` selects one whole row per group and, unlike a ranking window, allows partial
    aggregation before the shuffle. `non_null_cols` must never contain nulls.
    """
    nulls_last_fields = [
        field
        for name in nullable_cols
        for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    return struct(*non_null_cols, *nulls_last_fields)


def exact_sum(value: ColumnOrName) -> Column:
    """Sum doubles as six-place decimals, so that row order cannot affect rounding."""
    return F.sum(column(value).cast("decimal(28,6)"))


def format_petajoules(energy_gj: ColumnOrName) -> Column:
    """Format whole gigajoules as petajoules to one decimal place. Decimal arithmetic gives exact half-up rounding."""
    return F.round(column(energy_gj).cast("decimal(25,0)") / 1_000_000, 1).cast(
        "string"
    )
