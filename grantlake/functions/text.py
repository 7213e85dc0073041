"""Text cleaning and matching expressions.

Everything here returns a ``Column`` and stays inside the JVM, so it is
compiled by whole-stage codegen and never leaves for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the separator categories plus the ASCII control blanks
# and NEXT LINE.  Written out so the same class works in Java regex and RE2.
WS_CLASS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"
_EDGE_WS = rf"^{WS_CLASS}+|{WS_CLASS}+$"
# The same characters, one by one.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, newlines, no-break spaces) at both ends.

    Most texts have none there, and looking at their first and last character
    is much cheaper than searching them with the pattern.
    """
    text, blanks = _col(c), F.lit(WHITE_SPACE)
    at_edge = blanks.contains(F.substring(text, 1, 1)) | blanks.contains(F.substring(text, -1, 1))
    return F.when(at_edge, F.regexp_replace(text, _EDGE_WS, "")).otherwise(text)


def clean_text(c: Column | str) -> Column:
    """Stripped text, with the empty string turned into NULL; case is kept."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    return clean_text(c).isNull()


def fold_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only; other letters keep their case (SQL LIKE folding)."""
    return F.translate(_col(c), _UPPER, _LOWER)


def like_contains(c: Column | str, text: Column | str) -> Column:
    """``c LIKE '%text%'`` with ASCII case folding on both sides.

    ``%`` and ``_`` typed by the user stay wildcards and there is no escape
    character, so a backslash is matched literally.  Text without wildcards
    takes the cheap substring path; only wildcard text compiles a pattern.
    ``text`` may be a literal or a per-row column (one search per request).
    NULL on either side never matches.
    """
    t = F.lit(text) if isinstance(text, str) else text
    folded_col = fold_ascii(c)
    folded_text = fold_ascii(t)
    has_wildcard = folded_text.contains("%") | folded_text.contains("_")
    pattern = F.concat(
        F.lit("%"), F.replace(folded_text, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    return F.when(has_wildcard, F.like(folded_col, pattern)).otherwise(
        folded_col.contains(folded_text)
    )


def contains_any_literal(c: Column | str, needles: list[str]) -> Column:
    """Case-sensitive literal substring test against a list; NULL never matches."""
    col = _col(c)
    if not needles:
        return F.lit(False)
    out = None
    for n in needles:
        term = col.contains(F.lit(n))
        out = term if out is None else (out | term)
    return F.coalesce(out, F.lit(False))
