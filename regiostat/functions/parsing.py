"""Strict parsing of the text columns of the landed files.

The source files carry dates and district keys as text. A value that cannot be
read must stop the job instead of silently turning into NULL, so these helpers
raise a descriptive error from inside the plan (``raise_error``). They do not
depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_FORMAT = "yyyy-MM-dd"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str, what: str = "date") -> Column:
    """Read ``yyyy-MM-dd`` text as a date; NULL stays NULL, anything else raises."""
    c = _col(c)
    parsed = F.try_to_date(c, ISO_DATE_FORMAT)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))))
        .otherwise(parsed)
    )


def _strict_integral(c: Column | str, type_name: str, what: str) -> Column:
    c = _col(c)
    value = c.try_cast(type_name)
    return (
        F.when(c.isNull(), F.lit(None).cast(type_name))
        .when(value.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))))
        .otherwise(value)
    )


def strict_int(c: Column | str, what: str = "integer") -> Column:
    """Read base-ten text as an int ('01001' gives 1001); bad or overflowing text raises."""
    return _strict_integral(c, "int", what)


def strict_long(c: Column | str, what: str = "integer") -> Column:
    """Like :func:`strict_int` for 64-bit values."""
    return _strict_integral(c, "bigint", what)


def digits_to_int(c: Column | str, what: str = "district key") -> Column:
    """Guarded key parse: the text without leading and trailing spaces, if it is
    one or more ASCII digits, as an int; otherwise NULL. Overflowing digits raise.

    ``\\z`` anchors at the very end; ``$`` would also accept a final newline.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(r"^[0-9]+\z"), strict_int(trimmed, what)).otherwise(
        F.lit(None).cast("int")
    )


def date_substrings(c: Column | str) -> Column:
    """All substrings of the text shaped like ``yyyy-MM-dd``, at every offset and
    in text order (overlapping matches included). Valid or not."""
    c = _col(c)
    return F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(c) - 9, F.lit(0))),
            lambda i: F.substring(c, i, 10),
        ),
        lambda s: s.rlike(_ISO_DATE_SHAPE),
    )


def first_valid_date(c: Column | str) -> Column:
    """The first substring of the text that is a valid ``yyyy-MM-dd`` calendar date."""
    valid = F.filter(date_substrings(c), lambda s: F.try_to_date(s, ISO_DATE_FORMAT).isNotNull())
    return F.try_to_date(F.try_element_at(valid, F.lit(1)), ISO_DATE_FORMAT)
