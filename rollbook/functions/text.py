"""Column functions for cleaning listing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space characters that SQL TRIM strips: U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000.
# Tabs, carriage returns and newlines are not among them and stay.
SPACES = ("\u0020\u00a0\u1680"
          "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u202f\u205f\u3000")

PHONE_MODES = ("digits", "first_only")


def trim_spaces(col: Column) -> Column:
    """Strip the SPACES characters from both ends; inner text is kept.

    Of these, ASCII text can only hold U+0020, which Spark strips much faster
    than a set of characters.
    """
    return F.when(F.octet_length(col) == F.length(col), F.trim(col)).otherwise(F.btrim(col, F.lit(SPACES)))


def clean_text(col: Column) -> Column:
    """Trim, then turn an empty result into null. Case and inner spaces stay."""
    return F.nullif(trim_spaces(col), F.lit(""))


def clean_phone(col: Column, mode: str = "digits") -> Column:
    """Phone text to its digits; null when nothing is left.

    ``digits`` removes every non-digit, which is what the directory documents.
    ``first_only`` removes only the first non-digit, as a SQL regex replace
    without the global flag does; it is kept so results can be compared with
    tables built that way.
    """
    base = trim_spaces(F.coalesce(col, F.lit("")))
    if mode == "digits":
        cleaned = F.regexp_replace(base, r"[^0-9]", "")
    elif mode == "first_only":
        cleaned = F.regexp_replace(base, r"^([0-9]*)[^0-9]", "$1")
    else:
        raise ValueError(f"phone mode must be one of {PHONE_MODES}, not {mode!r}")
    return F.nullif(cleaned, F.lit(""))
