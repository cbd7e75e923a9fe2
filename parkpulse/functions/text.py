"""Column expressions for text files, lines and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF.
LINE_BREAK = "\r\n|\r|\n"
# ASCII white space inside a line: space, tab, vertical tab, form feed.
LINE_SPACE = "[ \t\u000b\f]+"
# ASCII white space of the classic word counter: the above plus CR and LF.
WC_SPACE = " \t\n\u000b\f\r"
# Reading separators: commas and any Unicode white space (CR and LF included).
READING_SEPARATORS = "(?U)[\\s,]+"
# A reading: optional sign and ASCII digits only.
READING_PATTERN = "^[+-]?[0-9]+$"


def split_lines(text: Column) -> Column:
    """The lines of a text file; a final terminator opens no empty line.

    An empty text has no lines; a null text gives null.
    """
    body = F.regexp_replace(text, f"({LINE_BREAK})\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def line_tokens(line: Column) -> Column:
    """Tokens between runs of ASCII white space, empty end tokens kept.

    An empty line has one (empty) token and ``' a b '`` has four.
    """
    return F.split(line, LINE_SPACE, -1)


def reading_tokens(body: Column) -> Column:
    """Non-empty tokens of a reading file, split on commas and white space."""
    return F.array_remove(F.split(body, READING_SEPARATORS, -1), "")


def reading_value(token: Column) -> Column:
    """The token as a 64-bit integer, or null when it is not a valid reading."""
    return F.when(token.rlike(READING_PATTERN), token.try_cast("bigint"))


def wc_words(text: Column) -> Column:
    """Maximal runs of characters that are not ASCII white space."""
    return F.regexp_count(text, F.lit(f"[^{WC_SPACE}]+"))


def newline_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def body_pieces(body: Column, size: int) -> Column:
    """Cut a file body into pieces of at most ``size`` characters, each ending
    just before a separator (comma or white space), so no token is cut; a
    token longer than ``size`` becomes a piece of its own."""
    return F.regexp_extract_all(
        body, F.lit(f"(?U)(?s).{{1,{size}}}(?=[\\s,]|\\z)|[^\\s,]+"), 0)
