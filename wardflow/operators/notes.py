"""Per-note text features: normalisation, lengths, sentences, lexicon hits, sections, negation.

The term lists come from a lexicon table (``lexicon, term``). It is a fixed lookup
table, so it is read once on the driver - with a hard size check - and compiled into a
handful of regular expressions. Each note is then scanned by native regex expressions
inside the task: one scan per lexicon for all its single words, plus one per phrase.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.scalar import long_note_flag
from wardflow.operators.cohort import collapse_copies
from wardflow.functions.text import (
    char_length,
    count_suffix_tokens,
    count_terms,
    cue_count,
    has_any_word,
    normalize_text,
    normalized_token_count,
    ratio_or_zero,
    sentence_count,
)

MAX_LEXICON_TERMS = 10_000

# Lexicon names used for each feature.
KEYWORD_LEXICONS = {
    "kw_chronic_disease": "chronic_disease",
    "kw_symptoms": "symptom",
    "kw_medications": "medication",
}
SUFFIX_LEXICON = "med_suffix"
NEGATION_LEXICON = "negation"
SECTION_LEXICONS = {
    "has_allergies_section": "section_allergies",
    "has_medications_section": "section_medications",
    "has_brief_hospital_course": "section_hospital_course",
}


@dataclass(frozen=True)
class Lexicon:
    """Term lists by lexicon name."""

    terms: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def get(self, name: str) -> tuple[str, ...]:
        return self.terms.get(name, ())

    @classmethod
    def from_table(cls, table: DataFrame, limit: int = MAX_LEXICON_TERMS) -> Lexicon:
        """Read a ``lexicon, term`` table; refuses tables larger than ``limit`` terms."""
        rows = table.select("lexicon", "term").where(F.col("term").isNotNull()).limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"lexicon table has more than {limit} terms; it must be a small lookup table")
        out: dict[str, list[str]] = {}
        for r in rows:
            out.setdefault(r["lexicon"], []).append(r["term"].lower())
        return cls({k: tuple(sorted(set(v))) for k, v in out.items()})


def normalize_notes(df: DataFrame, text: str = "text", out: str = "text_norm") -> DataFrame:
    """Add normalised text, its length in code points and its whitespace token count."""
    norm = df.select("*", normalize_text(text).alias(out))
    return norm.select(
        "*",
        char_length(out).alias("text_chars"),
        normalized_token_count(out).alias("text_tokens"),
    )


def keyword_columns(lowered: Column, lexicon: Lexicon) -> list[Column]:
    return [count_terms(lowered, lexicon.get(name)).alias(col) for col, name in KEYWORD_LEXICONS.items()]


def suffix_column(lowered: Column, lexicon: Lexicon) -> Column:
    return count_suffix_tokens(lowered, lexicon.get(SUFFIX_LEXICON)).alias("kw_med_suffix_hits")


def section_columns(lowered: Column, lexicon: Lexicon) -> list[Column]:
    return [has_any_word(lowered, lexicon.get(name)).alias(col) for col, name in SECTION_LEXICONS.items()]


def negation_columns(lowered_norm: Column, tokens: Column, lexicon: Lexicon) -> list[Column]:
    count = cue_count(lowered_norm, lexicon.get(NEGATION_LEXICON))
    return [count.alias("negation_count"), ratio_or_zero(count, tokens).alias("negation_density")]


def shape_columns(chars: Column, tokens: Column) -> list[Column]:
    return [ratio_or_zero(chars, tokens).alias("chars_per_token"), long_note_flag(tokens).alias("long_note_flag")]


def text_features(
    df: DataFrame,
    lexicon: Lexicon,
    text: str,
    tokens: str = "text_tokens",
    chars: str = "text_chars",
    with_sections: bool = True,
) -> DataFrame:
    """Add sentence, lexicon, suffix, shape and (optionally) section/negation features.

    ``text`` is scanned as given (callers pass normalised text); ``chars`` and ``tokens``
    must already be columns of ``df``. The text is lower-cased once and shared by every
    scan.
    """
    low = F.lower(F.col(text))
    cols: list[Column] = [
        sentence_count(text).alias("sentences"),
        *keyword_columns(low, lexicon),
        suffix_column(low, lexicon),
        *shape_columns(F.col(chars), F.col(tokens)),
    ]
    if with_sections:
        cols += section_columns(low, lexicon)
        cols += negation_columns(low, F.col(tokens), lexicon)
    return df.select("*", *cols)


NOTE_FEATURE_COLUMNS = (
    "row_id",
    "text_chars",
    "text_tokens",
    "chars_per_token",
    "long_note_flag",
    "sentences",
    "kw_chronic_disease",
    "kw_symptoms",
    "kw_medications",
    "kw_med_suffix_hits",
    "has_allergies_section",
    "has_medications_section",
    "has_brief_hospital_course",
    "negation_density",
)


def note_text_features(notes: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All per-note features over normalised text, one row per ``row_id``.

    Features are computed row by row first and copies are dropped afterwards, so only
    the small feature rows - not the note texts - are shuffled by the dedupe.
    """
    normed = normalize_notes(notes.select("row_id", "text"))
    feats = text_features(normed, lexicon, "text_norm")
    return collapse_copies(feats.select(*NOTE_FEATURE_COLUMNS))
