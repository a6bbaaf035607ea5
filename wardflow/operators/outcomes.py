"""Outcomes of hospital stays: death in hospital and the patient's next stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROSECONDS = 86_400_000_000


def days_between(start: Column | str, end: Column | str) -> Column:
    """Time from ``start`` to ``end`` in days of 24 hours, with fractions, in no time zone."""

    def within_day(ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)
        return (seconds * 1_000_000).cast("bigint")

    return F.date_diff(end, start) + (within_day(end) - within_day(start)) / DAY_MICROSECONDS


def readmissions(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Each stay's outcome: ``died``, the patient's next stay and ``readmitted_<days>d``.

    The next stay is the patient's other one with the earliest ``admittime`` at or after this
    ``dischtime``, ties going to the smallest ``hadm_id``; stays that begin earlier are
    skipped, even if they end later. After a death all columns on the next stay are null.

    Beginnings and ends of a patient's stays are read once in order of time, the latest
    first, each end taking the beginning that was seen last. A task holds the stays of one
    patient at a time.
    """
    stays = admissions.select("hadm_id", "subject_id", "admittime", "dischtime", (F.col("hospital_expire_flag") == 1).alias("died"))
    begins = F.struct(F.col("admittime").alias("at"), F.lit(True).alias("begins"), F.struct("admittime", "hadm_id").alias("stay"))
    ends = F.struct(F.col("dischtime").alias("at"), F.lit(False).alias("begins"), F.lit(None).alias("stay"))
    events = stays.select("*", F.explode(F.array(begins, ends)).alias("event")).select("*", "event.*").drop("event")
    seen = Window.partitionBy("subject_id").orderBy(F.desc("at"), F.desc("begins"), F.desc("hadm_id"))
    before = seen.rowsBetween(Window.unboundedPreceding, -1)
    # A stay may end when it begins; its end then takes the beginning seen before its own.
    first = events.withColumn("second", F.last("stay", ignorenulls=True).over(before))
    both = F.when(F.col("begins"), F.struct("stay", "second"))
    found = first.withColumn("near", F.last(both, ignorenulls=True).over(before)).where("not begins")
    own = F.equal_null(F.col("near.stay.hadm_id"), F.col("hadm_id"))
    following = found.withColumn("next", F.when(own, F.col("near.second")).otherwise(F.col("near.stay")))
    alive = ~F.coalesce("died", F.lit(False))
    gap = days_between("dischtime", "next.admittime")
    return following.select(
        "hadm_id",
        "subject_id",
        F.coalesce("died", F.lit(False)).alias("died"),
        F.when(alive, F.col("next.hadm_id")).alias("next_hadm_id"),
        F.when(alive, gap).alias("days_to_next"),
        F.when(alive, F.coalesce(gap <= days, F.lit(False))).alias(f"readmitted_{days}d"),
    )
