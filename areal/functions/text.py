"""Cleaning functions for exported text. None raise on invalid input, even in ANSI mode."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, translate, when

from areal.functions.columns import ColumnOrName, as_column

# A decimal with optional sign, point and exponent; a plain cast also accepts NaN, 1d or 0x1p3.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(string.whitespace))


def number(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, allowing surrounding whitespace; null otherwise."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def clean_text(text: ColumnOrName) -> Column:
    """Trim the text, converting empty strings and `nan` from DataFrame exports to null."""
    value = trimmed(text)
    return when(~value.isin("", "nan"), value)


def cleaned_code(text: ColumnOrName) -> Column:
    """Clean a code and strip the trailing `.0` left by a float conversion."""
    return regexp_replace(clean_text(text), r"\.0\z", "")


def is_yes(text: ColumnOrName) -> Column:
    """Return true if the trimmed text is `Y` or `y`; false otherwise, including `YES` and null."""
    return coalesce(trimmed(text).isin("Y", "y"), lit(False))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def header_key(text: ColumnOrName) -> Column:
    """Normalize a column header to lowercase, keeping only a-z, digits and underscores."""
    # Map the two non-ASCII capitals that lowercase to ASCII explicitly. Using `lower` would load
    # the full Unicode case tables, which takes seconds on each executor.
    capitals = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
    return regexp_replace(
        ascii_lower(translate(text, capitals, "ik")), "[^a-z0-9_]", ""
    )


def folded_name(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and drop non-alphanumeric ASCII; non-ASCII text is unchanged."""
    return regexp_replace(ascii_lower(text), r"[\p{ASCII}&&[^a-z0-9]]", "")
