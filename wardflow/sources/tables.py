"""Warehouse tables with declared schemas.

Every table is read with an explicit ``StructType`` so that no job depends on schema
inference, and a column subset is applied right at the scan so Parquet reads only the
columns a job uses (Catalyst also prunes later projections).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("dob", _TS), ("dod", _TS), ("expire_flag", _I)
    ),
    "admissions": _schema(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("dischtime", _TS),
        ("deathtime", _TS), ("admission_type", _S), ("admission_location", _S),
        ("discharge_location", _S), ("insurance", _S), ("language", _S), ("religion", _S),
        ("marital_status", _S), ("ethnicity", _S), ("diagnosis", _S),
        ("hospital_expire_flag", _I),
    ),
    "noteevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("chartdate", T.DateType()),
        ("charttime", _TS), ("storetime", _TS), ("category", _S), ("description", _S),
        ("iserror", _I), ("text", _S),
    ),
    "labevents": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _L),
        ("charttime", _TS), ("value", _S), ("valuenum", T.DoubleType()), ("valueuom", _S),
        ("flag", _S),
    ),
    "d_labitems": _schema(
        ("itemid", _L), ("label", _S), ("fluid", _S), ("category", _S), ("loinc_code", _S)
    ),
    "diagnoses_icd": _schema(
        ("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("seq_num", _L), ("icd9_code", _S)
    ),
    "note_lexicon": _schema(("term_id", _L), ("lexicon", _S), ("term", _S)),
}

WAREHOUSE_TABLES = ("patients", "admissions", "noteevents", "labevents", "d_labitems", "diagnoses_icd")


def table_path(source: str, name: str) -> str:
    """Location of one table under a folder of ``<name>.parquet`` tables."""
    return f"{source.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession,
    source: str,
    name: str,
    columns: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one warehouse table with its declared schema, keeping only ``columns``.

    ``source`` is a folder holding ``<name>.parquet`` (or another format given by
    ``fmt``); a catalog table can be used instead by passing ``fmt="table"`` and the
    database as ``source``.
    """
    schema = SCHEMAS[name]
    if fmt == "table":
        df = spark.read.table(f"{source}.{name}")
    elif fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(source, name))
    else:
        df = spark.read.schema(schema).format(fmt).load(f"{source.rstrip('/')}/{name}.{fmt}")
    if columns is not None:
        df = df.select(*columns)
    return df


class Warehouse:
    """The six warehouse tables plus the note lexicon under one folder.

    ``note_partitions`` deals the notes evenly to that many partitions, for the rare table
    stored in fewer row groups than there are cores; by default they are read as stored.
    """

    def __init__(self, spark: SparkSession, source: str, fmt: str = "parquet", note_partitions: int | None = None):
        self.spark = spark
        self.source = source
        self.fmt = fmt
        self.note_partitions = note_partitions

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        df = scan_table(self.spark, self.source, name, columns, self.fmt)
        return df.repartition(self.note_partitions) if self.note_partitions and name == "noteevents" else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
