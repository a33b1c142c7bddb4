"""Text cleaning and label normalisation as native Spark expressions.

Everything here is a ``Column -> Column`` function built from ``lower``,
``regexp_replace``, ``split`` and ``isin`` so it runs inside whole-stage
code generation; no Python runs per row.

The patterns use Java regex syntax.  Java's ``\\s`` and ``.`` differ from
Python's (no-break space, ``\\r``), so white space is spelled out as an
explicit class: the characters Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a regex character-class body (tab to CR, the
# information separators, space, NEL, no-break space and the Unicode spaces).
WHITESPACE_CLASS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Bracket tags such as "[Verse 1]"; a tag may span \r but never \n.
TAG_PATTERN = r"\[[^\]\n]*\]"
# A run starting with "http" or "www" up to the next white space.
URL_PATTERN = r"(?:http|www)[^" + WHITESPACE_CLASS + r"]+"
# Anything that is not a-z, 0-9, Latin-1 letters U+00C0-U+00FF or the apostrophe.
SYMBOL_PATTERN = r"[^a-z0-9\x{c0}-\x{ff}']+"
# The same characters as ranges, which Java finds many times faster than by negation.
SYMBOL_RANGES = r"[\x{0}-&(-/:-`{-\x{bf}\x{100}-\x{10ffff}]+"
# Leading or trailing Unicode white space.
EDGE_WHITESPACE_PATTERN = r"\A[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z"

# Raw label spellings, compared after stripping and lower-casing.
POSITIVE_SPELLINGS = ("1", "true", "yes", "explicit", "e")
NEGATIVE_SPELLINGS = ("0", "false", "no", "non-explicit", "non explicit", "clean", "ne")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case the lyrics and reduce them to plain words separated by one space.

    Null gives ``''``.  Bracket tags, URLs and every run of characters outside
    ``a-z 0-9 U+00C0-U+00FF '`` are replaced by one space, in that order, and
    the result is trimmed.  The function is idempotent.
    """
    c = F.lower(F.coalesce(_col(text).cast("string"), F.lit("")))
    c = F.regexp_replace(c, TAG_PATTERN, " ")
    c = F.regexp_replace(c, URL_PATTERN, " ")
    c = F.regexp_replace(c, SYMBOL_RANGES, " ")
    return F.trim(c)


def word_count(clean: Column | str) -> Column:
    """Number of words of a cleaned text, splitting on single spaces."""
    return F.size(F.split(_col(clean), " "))


def strip_unicode(value: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(value).cast("string"), EDGE_WHITESPACE_PATTERN, "")


def normalize_label(raw: Column | str) -> Column:
    """Map a raw explicit-label spelling to 1, 0 or null.

    The value is read as text, stripped of surrounding white space and
    lower-cased; inner white space is kept, so ``'non  explicit'`` is null.
    """
    s = F.lower(strip_unicode(raw))
    return (
        F.when(s.isin(*POSITIVE_SPELLINGS), F.lit(1))
        .when(s.isin(*NEGATIVE_SPELLINGS), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
