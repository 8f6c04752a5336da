"""CSV parsing for columns in which each value is an entire file with its own header.

Spark's CSV source applies one header to all files and cannot identify a malformed file, so these
expressions split the text into records and fields instead. Lines end in LF or CRLF; double-quoted
fields may contain commas, line breaks and doubled quotes; empty lines are ignored. Repeated groups
are possessive, so matching takes linear time and constant stack space regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substr,
    when,
    zip_with,
)

from areal.functions.columns import ColumnOrName, as_column

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"|"|\r(?!\n))++'
_FIELD_PATTERN = rf'(?>(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*)'
_FIELD_PARTS_PATTERN = rf'(?:"({_QUOTED_CONTENT_PATTERN})")?+([^,]*),'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def decode_utf8(body: ColumnOrName) -> Column:
    """Decode UTF-8 bytes or text and strip the byte order mark; invalid bytes become U+FFFD."""
    text = as_column(body).cast("string")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return make_valid_utf8(without_bom)


def fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""
    record = as_column(record)
    terminated = concat(record, lit(","))
    parsed_fields = zip_with(
        regexp_extract_all(terminated, lit(_FIELD_PARTS_PATTERN), 1),
        regexp_extract_all(terminated, lit(_FIELD_PARTS_PATTERN), 2),
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def header(text: ColumnOrName) -> Column:
    """Return the fields of the first record."""
    return fields(regexp_extract(text, rf"\A(?:\r?\n)*+({_RECORD_PATTERN})", 1))


def is_well_formed(text: ColumnOrName, header_fields: ColumnOrName) -> Column:
    """Check that all quoted fields are closed and no record has more fields than the header."""
    pattern = concat(
        lit(rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,"),
        (array_size(header_fields) - 1).cast("string"),
        lit(r"}+(?:\n|\z))*+\z"),
    )
    return rlike(text, pattern)


def extract_data_records(text: ColumnOrName) -> Column:
    """Return the unparsed records of a well-formed file, excluding the header."""
    return F.slice(
        regexp_extract_all(text, lit(_RECORD_PATTERN), 0), 2, octet_length(text)
    )


def count_data_records(text: ColumnOrName) -> Column:
    """Count the records of a well-formed file, excluding the header."""
    return greatest(regexp_count(text, lit(_RECORD_PATTERN)) - 1, lit(0)).cast("long")


def has_data_record(text: ColumnOrName) -> Column:
    """Check whether a non-empty line follows the header; cheaper than counting records."""
    return rlike(text, lit(rf"\A(?:\r?\n)*+{_RECORD_PATTERN}(?:\r?\n)++(?!\z)"))
