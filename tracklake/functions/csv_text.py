"""Column expressions for parsing and formatting the CSV dialect of track records.

Fields are comma-delimited and records end at LF or CRLF. A field that starts with a quote extends
to its closing quote or the end of the text; quotes inside it are escaped by doubling. All other
quotes, backslashes and whitespace are treated literally.

``from_csv`` and ``to_csv`` require a fixed schema, but the jobs must count, report and forward
records with any number of fields. Unquoted text takes a fast path that skips the regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# All repetition is possessive, so matching takes linear time and constant stack space.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_PLAIN_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_INSIDE_QUOTES}"?|"|\r(?!\n))++'
_NEXT_FIELD = rf'\G,((?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n))*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_ALL_QUOTES_CLOSED = (
    rf'\A(?:[^"]++|{_OPENING_QUOTE}{_INSIDE_QUOTES}"|{_PLAIN_QUOTE})*+\z'
)

# U+3000 (ideographic space) is the highest Unicode whitespace code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and blank lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` ends in an unterminated quoted field."""
    return text.contains('"') & ~text.rlike(_ALL_QUOTES_CLOSED)


def count_fields(text: Column) -> Column:
    """Count the fields in the first record of ``text``; 0 if the first line is blank."""
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    return (
        when(_is_plain(text), comma_count + 1)
        .when(text.rlike(r"\A\r?\n"), 0)
        .otherwise(size(_raw_fields(text)))
    )


def split_fields(text: Column) -> Column:
    """Split the first record of ``text`` into unquoted fields."""
    unquoted = transform(_raw_fields(text), _unquote)
    return when(_is_plain(text), split(text, ",")).otherwise(unquoted)


def quote_field(field: Column) -> Column:
    """Quote and escape ``field`` only if it contains a comma, quote or line break."""
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)


def tidy_record(text: Column) -> Column:
    """Return the first record of ``text``, normalised to minimal quoting."""
    fields = transform(transform(_raw_fields(text), _unquote), quote_field)
    is_normalised = _is_plain(text) & ~text.contains("\r")
    return when(is_normalised, text).otherwise(array_join(fields, ","))


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(_WHITESPACE))


def _is_plain(text: Column) -> Column:
    return ~(text.contains('"') | text.contains("\n"))


def _raw_fields(text: Column) -> Column:
    return regexp_extract_all(concat(lit(","), text), lit(_NEXT_FIELD), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
