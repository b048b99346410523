"""CSV records as column expressions.

Incoming files arrive as one row per CSV record (``file_name``,
``line_number``, ``line``). Splitting them with built-in regular expressions
keeps the parse inside the JVM and lets Spark spread files of any size over
all executors, line by line.

Rules: one trailing carriage return is removed from each record and a
byte-order mark from the first; a blank record is skipped; fields split at
commas outside double quotes; inside quotes a doubled quote stands for one
quote; the quotes themselves are removed; nothing is trimmed; an empty field
is null. A record with an odd number of quotes has an unterminated quoted
field and cannot be split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma is outside quotes when an even number of quotes follows it. The
# quantifiers are possessive: quotes and other characters never overlap, so
# nothing is lost, and each comma costs one linear scan instead of
# backtracking through the rest of the record.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
# A quoted run: opening quote, text or doubled quotes, closing quote.
_QUOTED_RUN = r'"((?:[^"]|"")*+)"'
_BOM = "\ufeff"


def clean_record(line: Column, line_number: Column) -> Column:
    """The record without one trailing CR, and without a BOM on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_number == 1, F.regexp_replace(no_cr, "^" + _BOM, "")).otherwise(no_cr)


def is_blank_line(line: Column) -> Column:
    """Whether a raw line after the first is a blank record: empty, or only its CR.

    The same as an empty cleaned record from line 2 on, but a plain
    comparison on the stored column, which reaches the Parquet reader instead
    of running the clean-up expressions a second time in a filter.
    """
    return line.isin("", "\r")


def quotes_balanced(record: Column) -> Column:
    quotes = F.length(record) - F.length(F.regexp_replace(record, '"', ""))
    return (quotes % 2) == 0


def split_fields(record: Column) -> Column:
    """Raw fields of a record (quotes still in place), as an array of text."""
    return F.split(record, _SPLIT_OUTSIDE_QUOTES, -1)


def unquote(field: Column) -> Column:
    """A raw field's value: quotes removed, doubled quotes inside them made single; empty is null."""
    opened = F.regexp_replace(field, _QUOTED_RUN, "$1")
    value = F.regexp_replace(opened, '""', '"')
    return F.when(value != F.lit(""), value)


def parsed_fields(record: Column) -> Column:
    """Field values of a well-quoted record, or null when its quotes do not balance.

    Records without any quote (nearly all of them) take a plain split on
    commas; only quoted records go through the quote-aware split.
    """
    plain = F.transform(F.split(record, ",", -1), lambda f: F.when(f != F.lit(""), f))
    quoted = F.when(quotes_balanced(record), F.transform(split_fields(record), unquote))
    return F.when(F.instr(record, '"') == 0, plain).otherwise(quoted)
