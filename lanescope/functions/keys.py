"""Join keys for free-text names and product codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

CHAPTER_DIGITS = 2
HEADING_DIGITS = 4
PRODUCT_DIGITS = 6

FLOW_KEY = ("t", "i", "j", "k")
LANE_KEY = ("exporter_iso3", "importer_iso3", "k")


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the characters whose lowercase form contains a-z: A to Z, the Kelvin sign and the dotted capital I.

    Spark's ``lower`` would also work, but takes seconds to initialize its Unicode tables in every JVM that calls it.
    """
    dotted_capital_i = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
    text = replace(text, lit(dotted_capital_i), lit(dotted_capital_i.lower()))
    return translate(text, ascii_uppercase + "\N{KELVIN SIGN}", ascii_lowercase + "k")


def name_key(text: Column | str) -> Column:
    """Normalize a name: lowercase, collapse runs of characters outside a-z and 0-9 to a space, trim. Null becomes "".

    Accented characters are treated as separators, not folded, so a name and its mis-encoded variant get the same key.
    """
    return coalesce(trim(regexp_replace(ascii_lower(text), "[^a-z0-9]+", " ")), lit(""))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def has_digit(text: Column | str) -> Column:
    """Check whether a string contains an ASCII digit; null for null input. A leading digit short-circuits the regex."""
    text = as_column(text)
    return ((text >= "0") & (text < ":")) | text.rlike("[0-9]")


def is_product_code(text: Column | str) -> Column:
    """Check whether a string consists of exactly six ASCII digits."""
    return as_column(text).rlike(rf"\A[0-9]{{{PRODUCT_DIGITS}}}\z")


def code_key(text: Column | str) -> Column:
    """Normalize a code to its first six ASCII digits, keeping leading zeros and never padding. Null becomes "".

    Nearly all codes are already clean, and validating a code costs half as much as normalizing it.
    """
    normalized = substring(extract_digits(text), 1, PRODUCT_DIGITS)
    return coalesce(
        when(is_product_code(text), as_column(text)).otherwise(normalized), lit("")
    )


def chapter(code: Column | str) -> Column:
    """Return the HS chapter (first two digits) of a normalized code; shorter codes are returned unchanged."""
    return substring(code, 1, CHAPTER_DIGITS)


def heading(code: Column | str) -> Column:
    """Return the HS heading (first four digits) of a normalized code; shorter codes are returned unchanged."""
    return substring(code, 1, HEADING_DIGITS)


def covering_codes(code: Column | str) -> Column:
    """Return all prefixes of a normalized code, from its first digit to the full code."""
    prefix_lengths = range(1, PRODUCT_DIGITS + 1)
    return F.slice(
        array(*[substring(code, 1, length) for length in prefix_lengths]),
        1,
        F.length(code),
    )


def without_leading_zeros(code: Column | str) -> Column:
    """Strip leading zeros by round-tripping a code through an integer: 040211 becomes 40211 and 000 becomes 0."""
    return as_column(code).try_cast("int").cast("string")
