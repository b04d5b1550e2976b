"""Column expressions for building and parsing the small XML messages exchanged with the MES."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, regexp_extract_all, replace, when

from lotloom.functions.columns import ColumnLike, as_column

# Escape the ampersand first to avoid double escaping. CR is escaped because parsers normalize it to a line feed.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def escape(text: ColumnLike) -> Column:
    """Escape ``text`` as XML element content that round-trips exactly and cannot close an enclosing CDATA section.

    Returns null if the text contains a character that is invalid in XML 1.0 even when escaped.
    """
    escaped = when(~as_column(text).rlike(_INVALID_XML_CHARS), as_column(text))
    for character, entity in _XML_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def xml_element(name: str, *content: Column | str) -> Column:
    """Wrap already escaped content in ``<name>...</name>``. Plain strings are treated as literals."""
    return concat(lit(f"<{name}>"), *map(lit, content), lit(f"</{name}>"))


def extract_element_text(body: ColumnLike, name: str) -> Column:
    """Extract the text between the first ``<name>`` and the next ``</name>``, or null if there is no such pair.

    A document may be embedded as escaped text, so ``&lt;`` and ``&gt;`` are treated as angle brackets; other entities
    are left unchanged. A regex is used because truncated or non-XML responses would make an XML parser fail the job.
    """
    # Starting the pattern with a literal prefix lets the regex engine scan long bodies quickly.
    pattern = (
        f"(?s){name}(?<=<{name}|&lt;{name})(?:>|&gt;)(.*?)(?:<|&lt;)/{name}(?:>|&gt;)"
    )
    text = get(regexp_extract_all(body, lit(pattern), 1), 0)
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&gt;"), lit(">"))
