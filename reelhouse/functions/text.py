"""Column expressions over title and genre text.

Every function here takes and returns a ``Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: the Unicode White_Space
# property plus the four information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation deleted when titles are compared loosely.
LOOSE_PUNCTUATION = ",':-."

GENRE_SEPARATOR = "|"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends (``str.strip`` semantics)."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping white space."""
    return strip_ws(c) == F.lit("")


def split_title_year(title: Column) -> tuple[Column, Column]:
    """Split ``Name (YYYY)`` into the lookup title and lookup year text.

    When the title holds a ``(`` anywhere and a ``)`` in its last five
    characters, the lookup title is the stripped text before the last ``(``
    and the year is the last five characters without the final one, not
    validated. Otherwise the whole title is kept and the year is null.
    """
    has_year = title.contains("(") & F.right(title, F.lit(5)).contains(")")
    after_last = F.substring_index(title, "(", -1)
    before_last = F.left(title, F.length(title) - F.length(after_last) - 1)
    q_title = F.when(has_year, strip_ws(before_last)).otherwise(title)
    q_year = F.when(has_year, F.substring(title, -5, 4))
    return q_title, q_year


def release_year(title: Column) -> Column:
    """First bracketed four-digit number anywhere in the title, else null."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)", 1).try_cast("int")


def decade_label(year: Column) -> Column:
    """1995 gives ``1990s``; a null year stays null."""
    return F.when(
        year.isNotNull(),
        F.concat((year - F.pmod(year, F.lit(10))).cast("string"), F.lit("s")),
    )


def normalize_title(title: Column) -> Column:
    """Lower-case, delete ``, ' : - .`` and strip; inner spaces stay."""
    return strip_ws(F.translate(F.lower(title), LOOSE_PUNCTUATION, ""))


def sorted_words(norm: Column) -> Column:
    """Words of a normalised title split on runs of spaces, sorted."""
    return F.array_sort(F.split(norm, " +"))


def title_grams(norm: Column) -> Column:
    """Distinct runs of three characters; a shorter title is its own gram.

    An empty title has no grams.
    """
    n = F.length(norm)
    runs = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(norm, i, F.lit(3)))
    return (
        F.when(n >= 3, F.array_distinct(runs))
        .when(n > 0, F.array(norm))
        .otherwise(F.array().cast("array<string>"))
    )


def genre_tokens(genres: Column) -> Column:
    """Split on the literal pipe, keeping empty tokens; null when blank."""
    return F.when(
        genres.isNotNull() & ~is_blank(genres),
        F.split(genres, "\\" + GENRE_SEPARATOR, -1),
    )
