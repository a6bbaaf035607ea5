"""Structured Streaming versions of the note, cohort and lab jobs.

Sources are folders of Parquet files read as streams with declared schemas. Every job
keeps its progress in a checkpoint folder, so stopping and restarting resumes from the
last committed micro-batch: state (kept notes, lab aggregates, seen row ids) lives in
Spark's state store, and sinks are written so that replaying a batch cannot double
count - keyed tables overwrite the batch's own version, the file sink commits through
its metadata log.

State grows with the number of keys (admissions, lab rows); on a cluster run these jobs
with the RocksDB state store provider so state spills to local disk and checkpoints
incrementally.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.text import char_length, strip_markers
from wardflow.operators.cohort import ABNORMAL_FLAG, DISCHARGE_CATEGORY, first_n_joined
from wardflow.operators.joins import bounded_broadcast
from wardflow.operators.labs import lab_reasons
from wardflow.operators.notes import NOTE_FEATURE_COLUMNS, Lexicon, normalize_notes, text_features
from wardflow.sources.keyed import KeyedTable
from wardflow.sources.tables import SCHEMAS


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def read_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of a warehouse table as they land, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- longest discharge note per admission ----------------------------------------------

KEPT_NOTE_COLUMNS = ("hadm_id", "row_id", "subject_id", "original_length", "cleaned_text", "cleaned_length")


def kept_note_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "hadm_id bigint, row_id bigint, subject_id bigint, original_length bigint, cleaned_text string, cleaned_length bigint"
    return KeyedTable(spark, path, "hadm_id", _schema(schema))


def discharge_cohort_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the longest discharge note per admission, markers removed, as notes arrive.

    A streaming ``max`` over (length, -row_id) per admission holds the current winner
    in state; each micro-batch upserts only the admissions whose winner it touched.
    Copies of a note cannot change a maximum, so they need no separate dedupe.
    """
    notes = read_stream(spark, landing, "noteevents", max_files_per_trigger)
    kept = notes.where((F.col("category") == F.lit(DISCHARGE_CATEGORY)) & F.col("hadm_id").isNotNull())
    rank = F.struct(
        F.coalesce(char_length("text"), F.lit(-1)).alias("len"),
        (-F.col("row_id")).alias("neg_row"),
        F.col("row_id"),
        F.col("subject_id"),
        F.col("text"),
    )
    best = kept.groupBy("hadm_id").agg(F.max(rank).alias("b"))
    table = kept_note_table(spark, table_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cleaned = strip_markers(F.col("b.text"))
        rows = batch.select(
            "hadm_id",
            F.col("b.row_id").alias("row_id"),
            F.col("b.subject_id").alias("subject_id"),
            char_length(F.col("b.text")).alias("original_length"),
            cleaned.alias("cleaned_text"),
            char_length(cleaned).alias("cleaned_length"),
        )
        table.write(rows, batch_id)

    writer = best.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- per-note features ------------------------------------------------------------------

def note_feature_stream(
    spark: SparkSession,
    landing: str,
    lexicon: Lexicon,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the text features of every newly filed note exactly once per ``row_id``.

    ``dropDuplicates`` on ``row_id`` remembers seen notes in state; the Parquet file sink
    commits each batch through its metadata log, so a replayed batch is not appended
    twice. Read the sink with ``spark.read.parquet(sink)``.
    """
    notes = read_stream(spark, landing, "noteevents", max_files_per_trigger).select("row_id", "text")
    fresh = notes.dropDuplicates(["row_id"])
    feats = text_features(normalize_notes(fresh), lexicon, "text_norm").select(*NOTE_FEATURE_COLUMNS)
    writer = feats.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- lab rollup ---------------------------------------------------------------------------

LABEL_STATE_SCHEMA = "hadm_id bigint, label string, first struct<charttime:timestamp_ntz,itemid:bigint,row_id:bigint>, events bigint, abnormal bigint"
ROLLUP_SCHEMA = "hadm_id bigint, lab_summary string, abnormal_lab_count bigint, total_labs bigint"
# Buckets of the per-(admission, label) table, so a micro-batch reads only the buckets
# holding the admissions it touched.
LABEL_BUCKETS = 32


@dataclass
class LabRollupTables:
    labels: KeyedTable
    rollup: KeyedTable


def lab_rollup_tables(spark: SparkSession, out_dir: str) -> LabRollupTables:
    return LabRollupTables(
        KeyedTable(spark, f"{out_dir}/lab_labels", ["hadm_id", "label"], _schema(LABEL_STATE_SCHEMA), buckets=LABEL_BUCKETS, bucket_key="hadm_id"),
        KeyedTable(spark, f"{out_dir}/lab_rollup", "hadm_id", _schema(ROLLUP_SCHEMA)),
    )


def lab_rollup_stream(
    spark: SparkSession,
    landing: str,
    items: DataFrame,
    out_dir: str,
    checkpoint: str,
    n: int = 10,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 16,
) -> StreamingQuery:
    """Keep each admission's lab rollup current as results stream in, late ones included.

    Copies of a result are dropped by ``row_id`` (kept in state), the fixed dictionary is
    broadcast, and a streaming aggregation by (admission, label) keeps the first event
    and counts. Each micro-batch upserts the touched (admission, label) entries and
    recomputes the rollup of the touched admissions only, reading just the hash buckets
    that hold them; every ``compact_every``
    batches both tables get a full snapshot so later reads skip the older change sets.
    No watermark is used, so a result charted long before or after its stay still
    counts.
    """
    labs = read_stream(spark, landing, "labevents", max_files_per_trigger).where(F.col("hadm_id").isNotNull())
    fresh = labs.dropDuplicates(["row_id"])
    labeled = fresh.join(bounded_broadcast(items.select("itemid", "label")), "itemid", "inner")
    per_label = labeled.groupBy("hadm_id", "label").agg(
        F.min(F.struct("charttime", "itemid", "row_id")).alias("first"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("flag") == F.lit(ABNORMAL_FLAG)).alias("abnormal"),
    )
    tables = lab_rollup_tables(spark, out_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tables.labels.write(batch.select("hadm_id", "label", "first", F.col("events").cast("bigint"), F.col("abnormal").cast("bigint")), batch_id)
        touched = batch.select("hadm_id").distinct()
        buckets = tables.labels.touched_buckets(touched)
        current = tables.labels.current(up_to=batch_id, only_buckets=buckets).join(touched, "hadm_id", "left_semi")
        rollup = first_n_joined(current, "hadm_id", "first", "label", n, "; ", ["abnormal", "events"]).select(
            "hadm_id",
            F.col("_joined").alias("lab_summary"),
            F.col("abnormal").alias("abnormal_lab_count"),
            F.col("events").alias("total_labs"),
        )
        tables.rollup.write(rollup, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            tables.labels.compact(batch_id)
            tables.rollup.compact(batch_id)

    writer = per_label.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- lab quarantine -------------------------------------------------------------------------

QUARANTINE_SCHEMA = "row_id bigint, reasons string, quarantined boolean, repeats bigint"


@dataclass
class QuarantineTables:
    clean: KeyedTable
    quarantine: KeyedTable


def quarantine_tables(spark: SparkSession, out_dir: str) -> QuarantineTables:
    return QuarantineTables(
        KeyedTable(spark, f"{out_dir}/clean", "row_id", _schema(QUARANTINE_SCHEMA)),
        KeyedTable(spark, f"{out_dir}/quarantine", "row_id", _schema(QUARANTINE_SCHEMA)),
    )


def lab_quarantine_stream(
    spark: SparkSession,
    landing: str,
    items: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Route streaming lab rows to a clean table or a quarantine with reasons.

    A streaming count per ``row_id`` gives the copies seen so far; each micro-batch
    upserts the touched rows into exactly one of the two keyed tables (copies of a row
    share its reasons, so a row never moves between them).
    """
    labs = read_stream(spark, landing, "labevents", max_files_per_trigger)
    per_row = lab_reasons(labs, items).groupBy("row_id").agg(
        F.max("reasons").alias("reasons"), F.count(F.lit(1)).alias("copies")
    )
    tables = quarantine_tables(spark, out_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "row_id", "reasons", (F.col("reasons") != F.lit("")).alias("quarantined"), (F.col("copies") - 1).cast("bigint").alias("repeats")
        )
        tables.clean.write(rows.where(~F.col("quarantined")), batch_id)
        tables.quarantine.write(rows.where(F.col("quarantined")), batch_id)

    writer = per_row.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def run_to_end(start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> None:
    """Start a stream with an available-now trigger and wait until it has consumed its input."""
    q = start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
