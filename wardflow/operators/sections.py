"""The titled sections of discharge summaries as rows of their own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import normalize_text, regex_escape

# Section titles of discharge summaries, as they are spelled in the result.
SECTION_TITLES = (
    "Allergies",
    "Service",
    "Chief Complaint",
    "Major Surgical or Invasive Procedure",
    "History of Present Illness",
    "Past Medical History",
    "Social History",
    "Physical Exam",
    "Pertinent Results",
    "Brief Hospital Course",
    "Medications on Admission",
    "Discharge Medications",
    "Discharge Disposition",
    "Discharge Diagnosis",
    "Discharge Condition",
    "Discharge Instructions",
    "Followup Instructions",
)


def text_sections(notes: DataFrame, text: str = "text", titles: Sequence[str] = SECTION_TITLES) -> DataFrame:
    """One row per section header of each text: its ``position``, ``title`` and ``body``.

    A header is a title and a colon at the start of a line, after spaces or tabs at most; a-z
    equal A-Z. Its body reaches to the next header or the text's end and is normalised.
    A repeated title gives a row each time. Other columns of ``notes`` are kept, its
    ``text`` is not. Texts without a header, and null ones, give no row.
    """
    header = rf"(?i)(?<![^\r\n])[ \t]*({'|'.join(map(regex_escape, titles))}):"
    spelt = F.create_map(*[F.lit(x) for title in titles for x in (title.lower(), title)])
    found = F.regexp_extract_all(text, F.lit(header), F.lit(1))
    # Cutting at the headers leaves what stands before the first one as the first piece.
    pieces = F.split(text, header)
    bodies = F.slice(pieces, F.lit(2), F.size(pieces))
    kept = [c for c in notes.columns if c != text]
    return notes.select(*kept, F.posexplode(F.arrays_zip(found.alias("title"), bodies.alias("body")))).select(
        *kept,
        (F.col("pos") + 1).alias("position"),
        spelt[F.lower("col.title")].alias("title"),
        normalize_text("col.body").alias("body"),
    )
