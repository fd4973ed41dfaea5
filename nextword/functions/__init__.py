"""Column expressions used by the operators: patterns, strict parsing and scoring."""

from nextword.functions.scoring import interpolation_weight, probability
from nextword.functions.text import (
    accepted,
    accepted_for_order,
    after_first_tab,
    before_first_tab,
    double_text,
    has_tab,
    java_double,
    ngram_pattern,
    rtrim_spaces,
    strict_int,
    strict_long,
    tab_fields,
    word_count,
)

__all__ = [
    "accepted",
    "accepted_for_order",
    "after_first_tab",
    "before_first_tab",
    "double_text",
    "has_tab",
    "interpolation_weight",
    "java_double",
    "ngram_pattern",
    "probability",
    "rtrim_spaces",
    "strict_int",
    "strict_long",
    "tab_fields",
    "word_count",
]
