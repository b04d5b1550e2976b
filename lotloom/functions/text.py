"""Helpers for string codes and identifiers."""

from collections.abc import Mapping
from hashlib import sha256
from urllib.parse import quote_plus

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    replace,
    sha2,
    substring,
    url_decode,
    url_encode,
    when,
)

from lotloom.functions.columns import ColumnLike, as_column

# Placeholders that upstream exports write for missing values.
NULL_STRINGS = ("NaT", "nan", "None", "")

# A lot number is prefixed with the number of the work order that produced the lot.
WORK_ORDER_LENGTH = 12

# URL encoding can triple a string's length, and file systems limit names to 255 bytes.
_MAX_FOLDER_BYTES = 75
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def extract_work_order(lot_no: ColumnLike) -> Column:
    """Extract the work order number (``mo_no``) from a lot number."""
    return substring(lot_no, 1, WORK_ORDER_LENGTH)


def is_non_empty(text: ColumnLike) -> Column:
    """Return true for a non-empty string, and false for an empty string or null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def equals_or_false(code: ColumnLike, value: object) -> Column:
    """Compare with null-safe equality, so a null code yields false instead of null."""
    return as_column(code).eqNullSafe(value)


def blank_to_null(text: ColumnLike) -> Column:
    """Replace the placeholders in ``NULL_STRINGS`` with null."""
    text = as_column(text)
    return when(~text.isin(*NULL_STRINGS), text)


def is_digits(text: ColumnLike, min_digits: int, max_digits: int) -> Column:
    """Check whether the entire string consists of ``min_digits`` to ``max_digits`` ASCII digits."""
    return as_column(text).rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z")


def parse_unsigned_int(text: ColumnLike, max_digits: int) -> Column:
    """Parse up to ``max_digits`` digits as a bigint. Signs, spaces, decimal points and longer strings yield null."""
    return when(is_digits(text, 1, max_digits), as_column(text).try_cast("bigint"))


def map_codes(
    code: ColumnLike, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up codes in ``mapping``, returning ``default`` for null or unmapped codes."""
    code = as_column(code)
    return coalesce(
        *(when(code == old, new) for old, new in mapping.items()), lit(default)
    )


def first_matching_label(
    conditions: Mapping[object, Column], default: object = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def to_folder_name(text: ColumnLike, shorten: bool = False) -> Column:
    """URL-encode a string as a portable ASCII folder name, using ``~`` for ``%`` so Spark does not escape it again.

    With ``shorten``, a string that is too long for a folder name is replaced by its hash, which is irreversible.
    """
    name = replace(replace(url_encode(text), lit("*"), lit("%2A")), lit("%"), lit("~"))
    return (
        when(octet_length(text) > _MAX_FOLDER_BYTES, sha2(text, 256)).otherwise(name)
        if shorten
        else name
    )


def partition_dir_name(text: bytes | None, shorten: bool = False) -> str:
    """Return the partition directory name Spark would write for ``to_folder_name``, for tasks that create it directly."""
    if not text:
        return _HIVE_DEFAULT_PARTITION
    if shorten and len(text) > _MAX_FOLDER_BYTES:
        return sha256(text).hexdigest()
    return quote_plus(text).replace("~", "%7E").replace("%", "~")


def from_folder_name(name: ColumnLike) -> Column:
    """Decode a ``to_folder_name`` value. Spark reads empty partition values as null, so null decodes to ``""``."""
    return coalesce(url_decode(replace(name, lit("~"), lit("%"))), lit(""))
