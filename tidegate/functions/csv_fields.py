"""Split CSV lines whose schema is only known from each file's header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Match a quoted or unquoted field and its trailing comma. Possessive quantifiers keep the regex engine
# from recursing on very long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"\G({_QUOTED}|[^,]*+),"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        field.rlike(rf"\A{_QUOTED}\z"), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing quotes but preserving whitespace.

    `from_csv` is unsuitable: it requires one schema for all rows and does not expose the field count.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
