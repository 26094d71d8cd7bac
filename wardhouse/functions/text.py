"""Text cleaning and case rules, as native Column expressions (no Python UDF)."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the cleaning rule keeps: ASCII letters and digits, space, tab, CR, LF, form feed
# and some punctuation. They are listed one by one: Java looks such a class up in a table, while it
# tries ranges one after the other, which takes ten times as long.
_KEPT_CLASS = f"{ascii_letters}{digits} \\t\\r\\n\\f,.'\";:!?()_&%$#@"
DISALLOWED_CHAR = f"[^{_KEPT_CLASS}]"
# Everything up to and including the first disallowed character; group 1 keeps the prefix.
FIRST_DISALLOWED = f"^([{_KEPT_CLASS}]*+)[^{_KEPT_CLASS}]"
LEADING_WHITESPACE = " \t\r\n\f"
# A split point in front of every letter that starts a word: a letter not preceded by
# a letter, digit or underscore.
WORD_START = "(?<![\\p{L}\\p{N}_])(?=\\p{L})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_whitespace(c) -> Column:
    return F.ltrim(_col(c), F.lit(LEADING_WHITESPACE))


def clean_text(c) -> Column:
    """Delete every disallowed character, then leading whitespace. NULL stays NULL.

    Trailing spaces stay. Accented letters are deleted, not transliterated.
    """
    return strip_leading_whitespace(F.regexp_replace(_col(c), DISALLOWED_CHAR, ""))


def clean_text_first_only(c) -> Column:
    """The single-replacement variant: delete only the first disallowed character."""
    return strip_leading_whitespace(F.regexp_replace(_col(c), FIRST_DISALLOWED, "$1"))


def clean(c, first_only: bool = False) -> Column:
    return clean_text_first_only(c) if first_only else clean_text(c)


def title_case(c) -> Column:
    """Lower-case, then upper-case each letter that starts the text or follows a
    character that is not a letter, digit or underscore: mary-ann o'NEIL -> Mary-Ann O'Neil.
    """
    c = _col(c)
    pieces = F.split(F.lower(c), WORD_START)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    # Most names are a single word of plain letters, which need not be taken apart.
    plain = c.rlike(f"\\A[{ascii_letters}]+\\z")
    return F.when(plain, F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))).otherwise(F.array_join(capped, ""))


def upper_case(c) -> Column:
    return F.upper(_col(c))


def full_name(first, last, sep: str = " ") -> Column:
    """Title-cased first and last name joined by sep; NULL when either part is NULL."""
    return F.concat(title_case(first), F.lit(sep), title_case(last))


def digits_to_int(c) -> Column:
    """An integer made from the digits of a text (zip codes); NULL when there are none."""
    found = F.regexp_replace(_col(c), f"[^{digits}]", "")
    return F.when(found == "", F.lit(None).cast("int")).otherwise(found.try_cast("int"))
