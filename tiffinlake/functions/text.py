"""Null handling, whitespace normalization and lookups for exported strings."""

import string
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column

# Null placeholders written by spreadsheets and export tools. Matched exactly, without trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array of single-line strings, sent to the JVM as one literal."""
    return F.split(F.lit("\n".join(values)), "\n")


def is_null_token(text: ColumnOrName) -> Column:
    """Check whether the string is one of `NULL_TOKENS`."""
    if isinstance(text, str):
        # A SQL expression takes one JVM call, whereas `isin` makes one per token.
        return F.expr(f"`{text}` IN {NULL_TOKENS}")
    return text.isin(*NULL_TOKENS)


def cell(text: ColumnOrName) -> Column:
    """Return an exported cell's value, replacing null tokens with null."""
    return F.when(~is_null_token(text), as_column(text))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the string and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, which is sufficient for matching English keywords."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    """Look up the key in a literal map, returning null if absent."""
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(map_col, key)
