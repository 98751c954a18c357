"""Column expressions shared by the operators: text forms, truncation, masks, rounding."""

from fieldprofile.functions.text import (
    NUMERIC_REGEX,
    TIMESTAMP_PATTERN,
    mask_pattern,
    qcol,
    ratio_half_up,
    text_form,
    truncate_text,
)

__all__ = [
    "NUMERIC_REGEX",
    "TIMESTAMP_PATTERN",
    "mask_pattern",
    "qcol",
    "ratio_half_up",
    "text_form",
    "truncate_text",
]
