"""Typed parsing of feed text.

ANSI mode rejects bad casts with an error, so every parse checks the text's
shape with a regular expression first and then uses a ``try_`` conversion.
Text that does not fit yields null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# \z ends a value; $ would also match before a final line break.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_SHAPE = r"^-?[0-9]+\z"
DIGITS_SHAPE = r"^[0-9]+\z"
# Plain digits with an optional decimal point; no sign, separators or symbols.
DECIMAL_SHAPE = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
POINT_SHAPE = r"^-?[0-9]+[.][0-9]+\z"
FRACTION_SHAPE = r"^-?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

MONEY = "decimal(18,2)"
PERCENT = "decimal(5,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c, fmt: str = DATE_FORMAT, shape: str = DATE_SHAPE) -> Column:
    """Date from text in ``fmt``; anything else, including impossible days, is null."""
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def as_timestamp(c, fmt: str = TIMESTAMP_FORMAT, shape: str = TIMESTAMP_SHAPE) -> Column:
    """Timestamp from text in ``fmt`` read in the session zone (UTC)."""
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))


def as_int(c) -> Column:
    """Integer from an optional minus and digits; out-of-range values are null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("int"))


def as_bigint(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


def as_double(c) -> Column:
    """Double from plain decimal text (an optional minus, digits and one point)."""
    c = _col(c)
    return F.when(c.rlike(FRACTION_SHAPE), c.try_cast("double"))


def as_decimal(c, dtype: str = MONEY) -> Column:
    """Decimal from plain digits with an optional point; rounded half-up to the scale."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast(dtype))


def parse_grams(c) -> Column:
    """Weight in grams: drop every lower-case ``g``; the rest must be digits (``3kg`` is null)."""
    stripped = F.regexp_replace(_col(c), "g", "")
    return F.when(stripped.rlike(DIGITS_SHAPE), stripped.try_cast("int"))


def parse_decimal_comma(c) -> Column:
    """A length written with a decimal comma or point: ``12,5`` is 12.5."""
    return as_double(F.regexp_replace(_col(c), ",", "."))


def parse_money(c) -> Column:
    """Price text: every ``$`` is removed; other symbols and separators make it null."""
    return as_decimal(F.regexp_replace(_col(c), "[$]", ""), MONEY)


def parse_percent(c) -> Column:
    """Percent text: ``21%`` and ``21`` are both 21 (not 0.21)."""
    return as_decimal(F.regexp_replace(_col(c), "%", ""), PERCENT)


def parse_quantity(c, spelled: dict[str, int] | None = None) -> Column:
    """Quantity: exact spelled words (default ``Two``) or trimmed integer text."""
    c = _col(c)
    spelled = {"Two": 2} if spelled is None else spelled
    out = as_int(F.trim(c))
    for word, value in spelled.items():
        out = F.when(c == F.lit(word), F.lit(value)).otherwise(out)
    return out


def magnitude(c, default: int | None = None) -> Column:
    """Absolute value of integer text; unparsable or null gives ``default``."""
    c = _col(c)
    value = F.abs(F.when(c.rlike(INTEGER_SHAPE), c.try_cast("decimal(38,0)"))).try_cast("int")
    return value if default is None else F.coalesce(value, F.lit(default))


def failed(raw, parsed: Column) -> Column:
    """True where text was present but did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()
