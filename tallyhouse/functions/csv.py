"""Column expressions for parsing CSV records, fields and quotes.

Spark's CSV source applies one header to a whole folder and cannot distinguish missing trailing
fields from empty ones. Partner files need per-file headers and that distinction, so they are read
as text and parsed with these expressions. A quote that does not enclose a whole field is treated
as a literal, so a stray quote does not corrupt other records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    btrim,
    concat,
    contains,
    endswith,
    flatten,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.text import ColumnOrName, as_column, full_match

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers prevent backtracking and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


class Dialect:
    """CSV parsing rules for a given separator. Whole files and single lines use the same grammar."""

    def __init__(self, separator: str):
        if separator not in (",", ";", "\t"):
            raise ValueError(
                f"A separator is a comma, a semicolon or a tab, not {separator!r}"
            )
        self._separator = sep = separator
        pad = "[ \t]*+".replace(sep, "")
        closing = rf'{_QUOTED_CONTENT_PATTERN}"{pad}(?={sep}|\r?\n|\r?\z)'
        field = rf'(?>{pad}"{closing}|[^{sep}\n]*+)'
        self._record = (
            rf'(?:\A{BYTE_ORDER_MARK})?+([^"\n]*+(?=\n)|{field}(?:{sep}{field})*+)\r?\n'
        )

        opening = rf'{pad}"(?={_QUOTED_CONTENT_PATTERN}"{pad}{sep})'
        self._content = rf'(?:{opening})?+((?<="){_QUOTED_CONTENT_PATTERN}|[^{sep}]*+)(?:"{pad})?+{sep}'

        unclosed = rf'{pad}"{_QUOTED_CONTENT_PATTERN}\z'
        self._opens = rf"(?:(?!{unclosed}){field}{sep})*+{unclosed}"
        self._closes = closing

    def records_by_line(self, content: ColumnOrName) -> Column:
        """Return an array with one entry per line: the record starting on that line, or null.

        A record may still have the trailing CR of a CRLF line ending.
        """

        def pad_continuation_lines(record: Column) -> Column:
            n_newlines = octet_length(record) - octet_length(replace(record, lit("\n")))
            return concat(
                array(record), array_repeat(lit(None).cast("string"), n_newlines)
            )

        records = regexp_extract_all(concat(content, lit("\n")), lit(self._record), 1)
        padded_records = flatten(transform(records, pad_continuation_lines))
        return when(_has_quote(content), padded_records).otherwise(split(content, "\n"))

    def first_record(self, content: ColumnOrName) -> Column:
        """Extract the first record from a file's content."""
        return strip_line_ending(
            regexp_extract(concat(content, lit("\n")), self._record, 1)
        )

    def split_fields(self, record: ColumnOrName) -> Column:
        """Split a record into fields and strip enclosing quotes. Inner quotes remain escaped."""
        terminated_record = concat(record, lit(self._separator))
        parsed_fields = regexp_extract_all(terminated_record, lit(self._content), 1)
        return when(_has_quote(record), parsed_fields).otherwise(
            split(record, self._separator)
        )

    def header_fields(self, record: ColumnOrName) -> Column:
        """Parse a header into trimmed column names. An empty record yields an empty array."""
        text = regexp_replace(record, rf"\A{BYTE_ORDER_MARK}", "")
        names = transform(self.split_fields(text), trimmed_text)
        return when(text != "", names).otherwise(array().cast("array<string>"))

    def quoting_of(self, line: ColumnOrName) -> Column:
        """Return a line's quote-state flags; null if it could be entirely inside a multiline field.

        ``opens``: parsed as the start of a record, the line opens a multiline field.
        ``closes``: parsed from inside a multiline field, the line properly closes that field.
        ``reopens``: the line closes that field and leaves a later field open.
        """
        patterns = {
            "opens": self._opens,
            "closes": self._closes,
            "reopens": f"{self._closes}{self._separator}{self._opens}",
        }
        flags = [
            as_column(line).rlike(rf"\A{patterns[name]}").alias(name)
            for name in patterns
        ]
        return when(
            _has_quote(line) & ~full_match(line, _QUOTED_CONTENT_PATTERN),
            struct(*flags),
        )


COMMAS, TABS = Dialect(","), Dialect("\t")


def _has_quote(text: ColumnOrName) -> Column:
    return contains(text, lit('"'))


def strip_line_ending(record: ColumnOrName) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    stripped = left(record, length(record) - 1)
    return when(endswith(record, lit("\r")), stripped).otherwise(as_column(record))


def field_text(field: Column) -> Column:
    """Unescape quotes in a field from :meth:`Dialect.split_fields`, preserving whitespace."""
    return replace(field, lit('""'), lit('"'))


def trimmed_text(field: Column) -> Column:
    """Unescape quotes in a field from :meth:`Dialect.split_fields` and trim spaces and tabs."""
    return btrim(field_text(field), lit(" \t"))
