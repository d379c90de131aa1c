"""Text cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends by the crawler's normaliser: space, LF, tab.
CRAWLER_TRIM = " \n\t"
# White space as a Unicode-aware ``strip()`` sees it, as a Java regex class.
WHITE_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def lower_each(c: Column) -> Column:
    """Lower-case one character at a time.

    Java's ``toLowerCase`` expands 'İ' to two characters and picks a final
    sigma by context; mapping those two first gives the per-character result.
    """
    return F.lower(F.translate(c, "İΣ", "iσ"))


def crawler_trim(c: Column, chars: str = CRAWLER_TRIM) -> Column:
    return F.btrim(c, F.lit(chars))


def normalize(c: Column) -> Column:
    """Trim space, LF and tab, then lower-case each character."""
    return lower_each(crawler_trim(c))


def strip_white(c: Column) -> Column:
    """Trim every kind of white space at both ends."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
