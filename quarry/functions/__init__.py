"""Column expressions shared by the parsers and operators (all JVM-side)."""

from quarry.functions.columns import (
    DECIMAL_TEXT,
    INT_TEXT,
    SMALL_INT_TEXT,
    array_dot,
    decimal_or_null,
    int32_or_null,
    is_decimal_text,
    is_int_text,
    strip_control,
)
