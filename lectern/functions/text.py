"""Text expressions: duration parsing, title case, tag normal form, JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A duration in seconds: optional white space and sign, ASCII digits, an optional
# '.' with digits, optional white space.  Group 1 is the signed whole part.
DURATION_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
_BLANK = r"^\s*$"
_DIGITS_ONLY = r"^\s*[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(c) -> Column:
    """Whole seconds of a duration text: the integer part, fraction dropped; else null.

    The same text gives the same number whatever the session's ANSI setting,
    because the cast is a ``try_cast`` of an already validated digit string.
    """
    whole = F.regexp_extract(_col(c), DURATION_PATTERN, 1)
    return F.when(whole != "", whole.try_cast("bigint"))


def duration_status(c) -> Column:
    """'missing', 'whole', 'fraction' or 'bad' for a duration text."""
    c = _col(c)
    return (
        F.when(c.isNull() | c.rlike(_BLANK), F.lit("missing"))
        .when(c.rlike(_DIGITS_ONLY), F.lit("whole"))
        .when(c.rlike(DURATION_PATTERN) & (F.regexp_extract(c, DURATION_PATTERN, 2) != ""), F.lit("fraction"))
        .otherwise(F.lit("bad"))
    )


def clock_seconds(c) -> Column:
    """Whole seconds of a duration such as PT1H10M12S, of whose three parts any may be absent, but not all; else null."""
    found = _col(c).rlike(r"^PT(?=[0-9])([0-9]+H)?([0-9]+M)?([0-9]+S)?\z")
    total = F.lit(0).cast("bigint")
    for unit, seconds in (("H", 3600), ("M", 60), ("S", 1)):
        # The 0 in front stands for an absent part.
        part = F.concat(F.lit("0"), F.regexp_extract(_col(c), f"([0-9]+){unit}", 1)).try_cast("bigint")
        total = F.try_add(total, F.try_multiply(part, F.lit(seconds).cast("bigint")))
    return F.when(found, total)


def title_words(c) -> Column:
    """Capitalise each space-separated word and lower-case the rest ('NASA' -> 'Nasa')."""
    return F.initcap(_col(c))


def normal_form(c) -> Column:
    """Tag or name normal form: spaces trimmed at both ends, then lower case."""
    return F.lower(F.trim(_col(c)))


def present(c) -> Column:
    """A required request field: neither missing, null nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def is_json_object(c) -> Column:
    """True when the text is one JSON object; JSON white space may surround it.

    A parser stops after the first value, so the text is read as the first
    element of an array that ends with a marker: anything after the object
    breaks the array or moves the marker.
    """
    c = _col(c)
    marker = "end of text"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parts = F.from_json(F.concat(F.lit("["), c, F.lit(f',"{marker}"]')), "array<string>", strict)
    return (c.rlike(r"^[ \t\r\n]*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == marker)).eqNullSafe(True)
