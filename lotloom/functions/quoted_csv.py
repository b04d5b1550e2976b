"""A CSV dialect Spark's writer cannot produce: all but selected numeric columns quoted, plus a trailing empty field."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace

_EMPTY_FIELD = '""'

RECORD_END = f",{_EMPTY_FIELD}\n"


def format_header(column_names: Sequence[str]) -> str:
    return ",".join(
        [*('"' + name.replace('"', '""') + '"' for name in column_names), _EMPTY_FIELD]
    )


def format_record(
    column_names: Sequence[str], unquoted: Collection[str] = ()
) -> Column:
    """Format a record without its line terminator. Embedded quotes are doubled; nulls become quoted empty fields."""
    fields = []
    for name in column_names:
        text = col(name).cast("string")
        if name not in unquoted:
            text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        fields.append(coalesce(text, lit(_EMPTY_FIELD)))
    return concat_ws(",", *fields, lit(_EMPTY_FIELD))
