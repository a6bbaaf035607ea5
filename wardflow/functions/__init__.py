"""Column expressions used by the operators: text features, dates, numbers, code lists."""

from wardflow.functions.scalar import (
    abnormal_ratio,
    age_at_event,
    clip,
    coerce_decimal,
    coerce_integer,
    long_note_flag,
    parse_code_list,
)
from wardflow.functions.text import (
    char_length,
    count_markers,
    count_suffix_tokens,
    count_terms,
    cue_count,
    has_any_word,
    normalize_text,
    normalized_token_count,
    ratio_or_zero,
    sentence_count,
    strip_markers,
    token_count,
)

__all__ = [
    "abnormal_ratio",
    "age_at_event",
    "char_length",
    "clip",
    "coerce_decimal",
    "coerce_integer",
    "count_markers",
    "count_suffix_tokens",
    "count_terms",
    "cue_count",
    "has_any_word",
    "long_note_flag",
    "normalize_text",
    "normalized_token_count",
    "parse_code_list",
    "ratio_or_zero",
    "sentence_count",
    "strip_markers",
    "token_count",
]
