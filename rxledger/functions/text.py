"""Text predicates and normalisations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheet exports write for a missing value; they are read as ''.
MISSING_TOKENS = ["NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN"]

# White space as found in the feed: ASCII white space and the non-breaking space.
_WS = "[\\s\\u00A0]"

# A GSTIN: two digits, five upper-case letters, four digits, one upper-case letter,
# one letter or digit, 'Z', one letter or digit.
GSTIN_PATTERN = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][A-Z0-9]Z[A-Z0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_missing(c: str | Column) -> Column:
    """Null and the missing-value tokens become ''; other text is kept byte for byte."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit("")).otherwise(c)


# The characters ``strip_ws`` removes: ASCII white space and the non-breaking space.
_WS_CHARS = " \t\n\x0b\f\r\u00a0"


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space, the non-breaking space included (no regex)."""
    return F.trim(_col(c), F.lit(_WS_CHARS))


def party_id(c: str | Column) -> Column:
    """A tax id or licence as a join key: trimmed, upper-cased, null as ''."""
    return F.coalesce(F.upper(strip_ws(c)), F.lit(""))


def name_key(c: str | Column) -> Column:
    """A name as a join key: lower-cased, white-space runs made one space, trimmed."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(_col(c)), f"{_WS}+", " "), "^ | $", ""
    )


def match_text(c: str | Column, q: str, regex: bool = False) -> Column:
    """True when the column contains q ignoring case, or matches regex q ignoring case.

    The literal form compares lower-cased text, so characters such as ``(`` need no
    escaping. A pattern is never lower-cased, because that would change classes
    such as ``\\D``; the ``(?iu)`` flag makes it case-insensitive instead.
    """
    c = _col(c)
    if regex:
        return F.coalesce(c.rlike("(?iu)" + q), F.lit(False))
    if q == "":
        return F.lit(True)
    return F.coalesce(F.lower(c).contains(q.lower()), F.lit(False))


def match_any(cols: list[str], q: str, regex: bool = False) -> Column:
    """OR of ``match_text`` over several columns; an empty query matches everything."""
    if q == "" and not regex:
        return F.lit(True)
    cond = F.lit(False)
    for c in cols:
        cond = cond | match_text(c, q, regex)
    return cond


def is_yes(c: str | Column) -> Column:
    """The flag test of the listings: upper-cased text equals 'YES', no trimming."""
    return F.coalesce(F.upper(_col(c)) == F.lit("YES"), F.lit(False))


def is_yes_or_y(c: str | Column) -> Column:
    """The lenient flag test: trimmed, upper-cased text is 'YES' or 'Y'."""
    return F.upper(strip_ws(c)).isin("YES", "Y")


def gstin_well_formed(c: str | Column) -> Column:
    """True when the text is a well-formed 15-character GSTIN, with no trimming."""
    return F.coalesce(_col(c).rlike(GSTIN_PATTERN), F.lit(False))
