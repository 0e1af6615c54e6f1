"""Column expressions for chat text: tokens, punctuation emphasis, normalised text.

All are built from Spark SQL functions, so they run inside whole-stage code generation.

Tokens (the scorer's rule 1): split the text on ASCII white space; strip ASCII punctuation
from both ends of each piece unless fewer than two characters would remain (which keeps
emoticons such as ``:)``); drop tokens shorter than two characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]+"
# Java's \p{Punct} is the 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"


# One white-space separated piece: its leading punctuation, its inner part (group 1)
# and its trailing punctuation.
PIECE = r"(?<![^ \t\n\x0B\f\r])\p{Punct}*([^ \t\n\x0B\f\r]*?)\p{Punct}*(?![^ \t\n\x0B\f\r])(?<=[^ \t\n\x0B\f\r])"


def tokens(text: Column) -> Column:
    """The text's tokens as an array, case preserved; null for null text.

    Two scans of the whole text with one pattern give every piece and its inner part
    side by side, so no per-token regular expression runs."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), 0)
    inners = F.regexp_extract_all(text, F.lit(PIECE), 1)
    kept = F.zip_with(pieces, inners, lambda p, i: F.when(F.length(i) >= 2, i).otherwise(p))
    return F.filter(kept, lambda t: F.length(t) >= 2)


def lower_tokens(text: Column) -> Column:
    return F.transform(tokens(text), F.lower)


def char_count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def normalised(text: Column) -> Column:
    """Trimmed, lower-cased, runs of white space collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def mentions(text: Column) -> Column:
    """Logins mentioned with '@': the rest of each white-space piece starting with '@',
    trailing ASCII punctuation removed, lower-cased, empty ones dropped."""
    pieces = F.filter(F.split(text, WHITESPACE), lambda p: F.startswith(p, F.lit("@")))
    logins = F.transform(
        pieces, lambda p: F.lower(F.regexp_replace(F.substring(p, 2, 1 << 30), r"\p{Punct}+$", ""))
    )
    return F.filter(logins, lambda s: F.length(s) > 0)


# Rule-1 tokens of a text column in DuckDB: white-space pieces, ASCII punctuation stripped
# from both ends unless fewer than two characters remain, then pieces shorter than two
# characters dropped.
def tokens_sql(text: str) -> str:
    strip = "regexp_replace(p, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')"
    return (
        f"list_filter(list_transform(regexp_split_to_array({text}, '[ \\t\\n\\x0B\\f\\r]+'), "
        f"lambda p: CASE WHEN length({strip}) >= 2 THEN {strip} ELSE p END), lambda t: length(t) >= 2)"
    )
