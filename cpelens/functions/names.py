"""Column expressions that split a CPE 2.3 name into its fields.

Two splits exist. The *plain* split cuts on every ':' and ignores escapes, which is
how the name tables have always been built: ``foo\\:bar`` becomes product ``foo\\`` and
shifts later fields right. The *spec* split follows the naming specification: a
backslash escapes the next character and only unescaped colons separate fields.
Both keep values verbatim (no unescaping, trimming or case folding), and both are
plain JVM expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cpelens.schemas import NAME_COLUMNS

#: A well-formed 2.3 name has this many colon-separated tokens.
NAME_TOKENS = 13

# One spec token followed by its separator, applied to the name with a ':' appended:
# an escape pair (unless it would swallow that appended ':'), a lone backslash right
# before it, or any character other than ':' and '\'.
_SPEC_TOKEN = r"(?s)((?:\\.(?!$)|\\(?=:$)|[^:\\])*):"

#: Token position of each name-table column under the plain split. The stored tables
#: put token 10 in target_hw and token 11 in target_sw, the reverse of the
#: specification's order.
PLAIN_POSITIONS = {
    "part": 2,
    "vendor": 3,
    "product": 4,
    "version": 5,
    "update_": 6,
    "edition": 7,
    "language": 8,
    "sw_edition": 9,
    "target_sw": 11,
    "target_hw": 10,
    "other": 12,
}

#: Token position of each column under the specification's order.
SPEC_POSITIONS = dict(PLAIN_POSITIONS, target_sw=10, target_hw=11)


def plain_tokens(name: Column) -> Column:
    """Tokens of ``name`` split on every ':' (trailing empty tokens kept)."""
    return F.split(name, ":", -1)


def spec_tokens(name: Column) -> Column:
    """Tokens of ``name`` split on unescaped ':' only; escapes stay in the values."""
    return F.regexp_extract_all(F.concat(name, F.lit(":")), F.lit(_SPEC_TOKEN), 1)


def token(tokens: Column, position: int) -> Column:
    """Zero-based token, or null when the name is shorter (never raises)."""
    return F.get(tokens, position)


def name_columns(tokens: Column, positions: dict[str, int] | None = None) -> list[Column]:
    """The eleven name-table columns taken from an array of tokens."""
    positions = positions or PLAIN_POSITIONS
    return [token(tokens, positions[c]).alias(c) for c in NAME_COLUMNS]


def triple_columns(tokens: Column) -> list[Column]:
    """part, vendor and product (tokens 2, 3 and 4)."""
    return [token(tokens, 2).alias("part"), token(tokens, 3).alias("vendor"), token(tokens, 4).alias("product")]
