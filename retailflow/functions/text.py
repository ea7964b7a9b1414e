"""Text cleansing expressions for codes, names and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Strip outer spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def alnum_only(c) -> Column:
    """Remove every character outside A-Z, a-z and 0-9."""
    return F.regexp_replace(_col(c), "[^A-Za-z0-9]", "")


def upper_code(c, trim: bool = False) -> Column:
    c = _col(c)
    return F.upper(F.trim(c) if trim else c)


def lower_code(c) -> Column:
    """Trim then lower-case: ``' SAVE10 '`` gives ``save10``; blanks give ''."""
    return F.lower(F.trim(_col(c)))


def title_case(c) -> Column:
    """First character upper-case, the rest lower-case: ``sATURDAY`` gives ``Saturday``."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def remap(c, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive replacement of listed values; others pass through."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def period_label(prefix: str, n: Column, year: Column) -> Column:
    """``Q1-2024`` or ``W3-2024``; the empty string when a part is null."""
    return F.coalesce(
        F.concat(F.lit(prefix), n.cast("string"), F.lit("-"), year.cast("string")), F.lit("")
    )


def or_default(c, text: str = "Not Available") -> Column:
    return F.coalesce(_col(c), F.lit(text))
