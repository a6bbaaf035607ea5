"""Note-text expressions, all native Spark (``Column -> Column``).

Every function here compiles to built-in string/regex expressions, so it runs inside
whole-stage code generation with no Python in the task. Patterns are Java regular
expressions; ``(?U)`` makes ``\\s`` mean Unicode white space.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# De-identification marker: '[**', anything but ']', then '**]'.
MARKER = r"\[\*\*[^\]]*\*\*\]"
# White space as note normalisation sees it: Unicode white space plus U+001C..U+001F.
SPACE = r"(?U)[\s\x1c-\x1f]+"
# A sentence piece: starts at a non-space, non-punctuation character, runs to the next
# '.', '!' or '?'. One match per non-blank piece between punctuation runs.
SENTENCE = r"(?U)[^.!?\s\x1c-\x1f][^.!?]*"
# Characters that make up a word for whole-word matching.
WORD_CHAR = r"[\p{L}\p{N}_]"
# Candidate drug tokens: an ASCII letter and two or more of a-z and '-'.
SUFFIX_TOKEN_CHARS = r"a-z\-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_escape(term: str) -> str:
    """Escape a literal for a Java regex (letters, digits and non-ASCII stay as they are)."""
    out = []
    for ch in term:
        if ch.isalnum() or ch == "_" or ord(ch) > 127:
            out.append(ch)
        elif ch == " ":
            out.append(" ")
        else:
            out.append("\\" + ch)
    return "".join(out)


def strip_markers(text: Column | str) -> Column:
    """Delete every de-identification marker, leaving the surrounding text as is."""
    return F.regexp_replace(_col(text), MARKER, "")


def count_markers(text: Column | str) -> Column:
    """Number of de-identification markers (0 for null text)."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(MARKER)), F.lit(0)).cast("bigint")


def char_length(text: Column | str) -> Column:
    """Length in code points as ``bigint``; null for null text."""
    return F.length(_col(text)).cast("bigint")


def normalize_text(text: Column | str) -> Column:
    """Null to empty, delete NUL, collapse white space runs to one space, trim."""
    t = F.coalesce(_col(text), F.lit(""))
    t = F.regexp_replace(t, r"\x00", "")
    t = F.regexp_replace(t, SPACE, " ")
    return F.trim(t)


def normalized_token_count(norm: Column | str) -> Column:
    """Whitespace tokens of an already normalised text: single spaces separate tokens.

    Counting separators avoids a regex scan: tokens = spaces + 1, or 0 for empty text.
    """
    n = _col(norm)
    spaces = F.length(n) - F.length(F.replace(n, F.lit(" "), F.lit("")))
    return F.when(F.length(n) == 0, F.lit(0)).otherwise(spaces + 1).cast("bigint")


def text_lengths(text: Column | str) -> tuple[Column, Column]:
    """``(text_chars, text_tokens)`` of a text after normalisation."""
    norm = normalize_text(text)
    return char_length(norm).alias("text_chars"), normalized_token_count(norm).alias("text_tokens")


def token_count(text: Column | str) -> Column:
    """Maximal runs of non-space characters in any text (0 for null or empty)."""
    return F.coalesce(
        F.regexp_count(_col(text), F.lit(r"(?U)[^\s\x1c-\x1f]+")), F.lit(0)
    ).cast("bigint")


def sentence_count(text: Column | str) -> Column:
    """Non-blank pieces between runs of '.', '!' and '?'; 0 for null or empty text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(SENTENCE)), F.lit(0)).cast("bigint")


def literal_count(text: Column, literal: str) -> Column:
    """Non-overlapping, left-to-right occurrences of ``literal`` (like ``str.count``).

    Uses string replacement instead of a regex: removed characters / literal length.
    """
    if not literal:
        raise ValueError("cannot count an empty literal")
    removed = F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))
    return (removed / F.lit(len(literal))).cast("bigint")


def _is_word(term: str) -> bool:
    return all(ch.isalnum() or ch == "_" for ch in term)


def whole_word_pattern(terms: Iterable[str]) -> str:
    """One regex matching any of ``terms`` as a whole word (no word character around)."""
    alts = sorted({regex_escape(t) for t in terms}, key=lambda s: (-len(s), s))
    return f"(?<!{WORD_CHAR})(?:{'|'.join(alts)})(?!{WORD_CHAR})"


def count_terms(lowered: Column, terms: Iterable[str]) -> Column:
    """Summed hits of lexicon ``terms`` in already lower-cased text.

    A term without a space counts its whole-word occurrences; a term with a space counts
    its non-overlapping substring occurrences. Hits of different terms are summed, so a
    phrase and a word inside it both score. Terms made only of word characters cannot
    overlap each other as whole words, so they share one regex scan; any other term gets
    its own count.
    """
    terms = sorted({t.lower() for t in terms if t})
    words = [t for t in terms if " " not in t and _is_word(t)]
    others = [t for t in terms if " " not in t and not _is_word(t)]
    phrases = [t for t in terms if " " in t]
    parts: list[Column] = []
    if words:
        parts.append(F.regexp_count(lowered, F.lit(whole_word_pattern(words))))
    for t in others:
        parts.append(F.regexp_count(lowered, F.lit(whole_word_pattern([t]))))
    for t in phrases:
        parts.append(literal_count(lowered, t))
    if not parts:
        return F.lit(0).cast("bigint")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.coalesce(total, F.lit(0)).cast("bigint")


def suffix_token_pattern(suffixes: Iterable[str]) -> str:
    """Regex matching each candidate token (see :func:`count_suffix_tokens`) that ends in a suffix.

    A token is the maximal run of ``[a-z-]`` starting at its first letter, at least three
    characters long. The pattern anchors at the start of a run, skips leading hyphens,
    requires a letter and two more run characters, and accepts the run only if it ends
    in one of the suffixes.
    """
    alts = sorted({regex_escape(s.lower()) for s in suffixes if s}, key=lambda s: (-len(s), s))
    c = SUFFIX_TOKEN_CHARS
    return f"(?<![{c}])\\-*(?=[a-z][{c}]{{2}})[{c}]*(?:{'|'.join(alts)})(?![{c}])"


def count_suffix_tokens(lowered: Column, suffixes: Iterable[str]) -> Column:
    """Tokens of lower-cased text that end with any of ``suffixes``, each token once."""
    suffixes = [s for s in suffixes if s]
    if not suffixes:
        return F.lit(0).cast("bigint")
    return F.coalesce(
        F.regexp_count(lowered, F.lit(suffix_token_pattern(suffixes))), F.lit(0)
    ).cast("bigint")


def has_any_word(lowered: Column, terms: Iterable[str]) -> Column:
    """1 if any term occurs as a whole word in lower-cased text, else 0 (tinyint)."""
    terms = [t.lower() for t in terms if t]
    if not terms:
        return F.lit(0).cast("tinyint")
    return F.coalesce(lowered.rlike(whole_word_pattern(terms)), F.lit(False)).cast("tinyint")


def cue_count(lowered_norm: Column, cues: Iterable[str]) -> Column:
    """Space-delimited cue occurrences in lower-cased normalised text.

    The text is padded with one space at each end and each cue is searched as
    ``' cue '``; matches of one cue do not overlap (so ``no no no`` counts 2), and the
    counts of different cues are summed.
    """
    padded = F.concat(F.lit(" "), F.coalesce(lowered_norm, F.lit("")), F.lit(" "))
    parts = [literal_count(padded, f" {c.lower()} ") for c in sorted(set(cues)) if c]
    if not parts:
        return F.lit(0).cast("bigint")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 when the denominator is 0 or either side is null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
