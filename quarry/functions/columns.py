"""Strict text-to-number parsing and small vector helpers as Column expressions.

Spark's casts are lenient: they trim white space and accept forms such as
``1d`` or ``Infinity``.  The parsers here first test the text against a
pattern and only then cast, so that ``" 12"`` or ``"12\\n"`` is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits.
INT_TEXT = r"[+-]?[0-9]+"
# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_TEXT = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# An integer of at most nine significant digits, which always fits 32 bits.
SMALL_INT_TEXT = r"[+-]?0*[0-9]{1,9}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the whole value is an optionally signed ASCII integer."""
    return _col(c).rlike(rf"^{INT_TEXT}\z")


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(rf"^{DECIMAL_TEXT}\z")


def int32_or_null(c: Column | str) -> Column:
    """The 32-bit integer written in ``c``, or null if it is not one.

    Out-of-range values are null too (``try_cast``).
    """
    c = _col(c)
    return F.when(is_int_text(c), c.try_cast("int"))


def decimal_or_null(c: Column | str) -> Column:
    """The nearest double to the decimal written in ``c``, or null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def strip_control(c: Column | str) -> Column:
    """Remove every character at or below U+0020 from both ends.

    Spark's ``trim`` only removes spaces, so tabs and carriage returns would
    survive it.
    """
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def array_dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays of equal length, as a double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
