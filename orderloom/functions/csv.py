"""Column expressions for splitting CSV text into lines and fields.

Spark's CSV source maps fields to columns by position and silently repairs malformed lines. Each
landed file has its own header and malformed lines must be preserved, so files are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted or unquoted field. The quantifiers are possessive because
# backtracking overflows the JVM stack on long fields.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?![^,])|([^,]*+))'

# Matches the next escaped quote ("") in a quoted field, from the field start or previous match.
_ESCAPED_QUOTE_PATTERN = r'((?:\nQ|\G)[^"\n]*+)""'


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping empty lines and the byte order mark."""
    text = F.when(content.startswith("\N{BOM}"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    normalized = F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    return F.array_remove(F.split(normalized, "\n"), "")


def first_line(content: Column) -> Column:
    """Return the first line ``split_lines`` would yield, or null, without scanning the rest."""
    line = F.regexp_extract(content, r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)", 1)
    return F.nullif(line, F.lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into fields and remove RFC 4180 quoting. Unquoted fields are unchanged.

    When fields may contain commas, the delimiter is replaced with LF, which cannot occur in a line.
    Each field is rewritten as its quoted text prefixed with ``Q`` and its unquoted text prefixed
    with ``B`` (one of which is empty), so doubled quotes are unescaped only in the quoted part.
    """
    tagged = F.regexp_replace(F.concat(F.lit(","), line), _FIELD_PATTERN, "\nQ$1\nB$2")
    unescaped = F.when(
        line.contains('""'), F.regexp_replace(tagged, _ESCAPED_QUOTE_PATTERN, '$1"')
    )
    merged = F.replace(F.substr(unescaped.otherwise(tagged), F.lit(3)), F.lit("\nB"))
    delimited = F.replace(merged, F.lit("\nQ"), F.lit("\n"))
    return F.when(line.contains('"'), F.split(delimited, "\n")).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an odd number of double quotes."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1
