"""Jobs end to end on the smallest tables: writes, reruns, guards, file round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from wardflow.operators import cohort as co
from wardflow.operators.quality import ValidationError
from wardflow.plans import acquire, clean, features, model, upsert
from wardflow.sources.files import read_csv, write_csv
from wardflow.sources.tables import SCHEMAS, Warehouse
from wardflow.streaming import jobs as streams


def _copy_tables(spark, src, dst, change=None):
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if change and name in change:
            df = change[name](df)
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_build_cohort_writes_and_reruns_identically(spark, sf_small, tmp_out):
    wh = Warehouse(spark, sf_small)
    first = acquire.build_cohort(wh, tmp_out).cohort.toPandas()
    again = acquire.build_cohort(wh, tmp_out)
    assert_same_rows(again.cohort.toPandas(), first)
    assert list(first.columns) == list(acquire.RAW_COHORT_COLUMNS)
    assert "dob" not in first.columns and "charttime" not in first.columns
    assert {r["side"] for r in again.join_report} == {"notes", "demographics", "labs", "diagnoses"}
    assert os.path.isdir(os.path.join(tmp_out, "reports", "cohort_checks"))


def test_build_cohort_fails_on_a_repeated_admission(spark, sf_small, tmp_out):
    data = _copy_tables(spark, sf_small, os.path.join(tmp_out, "data"), {"admissions": lambda df: df.unionByName(df.limit(1))})
    with pytest.raises(co.JoinCardinalityError):
        acquire.build_cohort(Warehouse(spark, data), os.path.join(tmp_out, "out"))


def test_csv_round_trip_keeps_awkward_text(spark, tmp_out):
    # Made-up note texts that exercise CSV quoting.
    texts = ['comma, "quoted" and \\ back', "line1\nline2\r\nline3", "é ü 中文 ✓", "  padded  ", None]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "id bigint, t string, ts timestamp_ntz")
    df = df.withColumn("ts", F.lit("2131-05-06 07:08:09.123456").cast("timestamp_ntz"))
    path = os.path.join(tmp_out, "csv")
    write_csv(df, path, quote_all=True)
    back = read_csv(spark, path, df.schema)
    assert_same_rows(back.toPandas(), df.toPandas())
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(tmp_out, "missing"), df.schema).collect()


def test_clean_and_features_keep_every_row(spark, sf_mid, tmp_out):
    wh = Warehouse(spark, sf_mid)
    raw = acquire.build_cohort(wh, tmp_out).cohort
    run = clean.clean_cohort(raw, tmp_out)
    f = run.funnel
    assert f["rows_before"] == f["dropped_short"] + f["dropped_duplicate"] + f["rows_after"]
    assert run.cleaned.count() == f["rows_after"]
    assert run.cleaned.where(F.col("text_chars") < 50).count() == 0
    feats = features.engineer_features(run.cleaned, wh.table("note_lexicon"), tmp_out, with_sections=True)
    assert feats.features.count() == run.cleaned.count()
    per_prefix = feats.features.select("hadm_id", F.explode("indicators")).withColumn("prefix", F.substring_index("key", "_", 1))
    sums = per_prefix.groupBy("hadm_id", "prefix").agg(F.sum("value").alias("s"))
    assert sums.where("s != 1").count() == 0
    assert sums.select("prefix").distinct().count() == 5


def test_strict_validation_fails_after_reporting(spark, sf_small, tmp_out):
    feats = spark.createDataFrame([(1, 1, 10)], "subject_id bigint, hadm_id bigint, text_chars bigint")
    with pytest.raises(ValidationError):
        model.validate_features(feats, tmp_out, strict=True)
    assert os.path.isdir(os.path.join(tmp_out, "reports", "validation"))


def test_pack_fits_on_train_only(spark, sf_mid, tmp_out):
    wh = Warehouse(spark, sf_mid)
    raw = acquire.build_cohort(wh, tmp_out).cohort
    cleaned = clean.clean_cohort(raw, tmp_out).cleaned
    feats = features.engineer_features(cleaned, wh.table("note_lexicon"), tmp_out, with_sections=True).features
    s = model.split_dataset(feats, tmp_out)
    packed = model.pack_dataset(s.assigned, cleaned, os.path.join(tmp_out, "p1"))
    train = packed.packed.where("split = 'train'")
    for c in ("text_chars", "kw_symptoms", "abnormal_lab_ratio"):
        m, sd = train.agg(F.avg(c), F.stddev_pop(c)).collect()[0]
        assert abs(m) < 1e-9 and (abs(sd - 1) < 1e-9 or sd == 0)
    # Changing val and test rows leaves the train output unchanged.
    changed = s.assigned.withColumn("text_chars", F.when(F.col("split") != "train", F.col("text_chars") * 1000).otherwise(F.col("text_chars")))
    repacked = model.pack_dataset(changed, cleaned, os.path.join(tmp_out, "p2"))
    a = packed.packed.where("split = 'train'").drop("indicators").toPandas()
    b = repacked.packed.where("split = 'train'").drop("indicators").toPandas()
    assert_same_rows(a, b)
    assert os.path.isdir(os.path.join(tmp_out, "p1", "packed", "csv"))


def test_upsert_equals_full_build_and_is_idempotent(spark, sf_mid, tmp_out):
    wh = Warehouse(spark, sf_mid)
    notes = wh.table("noteevents")
    early = F.col("storetime") < F.lit("2140-01-01").cast("timestamp_ntz")
    table = upsert.cohort_table(spark, os.path.join(tmp_out, "cohort"))
    upsert.load_cohort(wh, table, notes.where(early))
    later = notes.where(~F.coalesce(early, F.lit(False)))
    upsert.upsert_notes(wh, table, later)
    assert upsert.upsert_notes(wh, table, later) == 0
    assert_same_rows(upsert.current_cohort(table).toPandas(), acquire.assemble_cohort(wh).toPandas())


def test_stream_survives_restart_and_matches_batch(spark, sf_small, tmp_out):
    wh = Warehouse(spark, sf_small)
    notes = spark.read.parquet(os.path.join(sf_small, "noteevents.parquet"))
    ordered = notes.orderBy(F.col("storetime").isNull(), "storetime", "row_id").collect()
    landing = os.path.join(tmp_out, "landing")
    table_path, ckpt = os.path.join(tmp_out, "kept"), os.path.join(tmp_out, "ckpt")
    half = len(ordered) // 2
    for part in (ordered[:half], ordered[half:]):
        for i in range(0, len(part), 5):
            spark.createDataFrame(part[i : i + 5], notes.schema).coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_end(lambda: streams.discharge_cohort_stream(spark, landing, table_path, ckpt))
    got = streams.kept_note_table(spark, table_path).current().drop("cleaned_text", "cleaned_length")
    want = co.longest_note_per_admission(wh.table("noteevents"))
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())


def test_keyed_table_versions_tombstones_and_compaction(spark, tmp_out):
    from pyspark.sql import types as T

    from wardflow.sources.keyed import KeyedTable

    schema = T.StructType.fromDDL("k bigint, v string, gone boolean")
    t = KeyedTable(spark, os.path.join(tmp_out, "kt"), "k", schema, tombstone="gone")
    t.write(spark.createDataFrame([(1, "a", False), (2, "b", False)], schema), 0)
    t.write(spark.createDataFrame([(2, "c", False), (3, "d", False)], schema), 1)
    t.write(spark.createDataFrame([(2, "c", False), (3, "d", False)], schema), 1)
    assert sorted(map(tuple, t.current().collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert t.compact(1) == 1 and t.compact(1) == 1
    t.write(spark.createDataFrame([(1, None, True)], schema), 2)
    assert sorted(map(tuple, t.current().collect())) == [(2, "c"), (3, "d")]
    assert sorted(map(tuple, t.current(up_to=1).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_lab_rollup_stream_with_compaction_matches_batch(spark, sf_small, tmp_out):
    labs = spark.read.parquet(os.path.join(sf_small, "labevents.parquet"))
    items = spark.read.parquet(os.path.join(sf_small, "d_labitems.parquet"))
    landing = os.path.join(tmp_out, "landing")
    ranged = labs.repartitionByRange(6, "row_id").withColumn("chunk", F.spark_partition_id())
    staged = os.path.join(tmp_out, "staged")
    ranged.write.partitionBy("chunk").parquet(staged)
    staged_df = spark.read.parquet(staged)
    out, ckpt = os.path.join(tmp_out, "tables"), os.path.join(tmp_out, "ckpt")
    for chunk in range(6):
        staged_df.where(F.col("chunk") == chunk).drop("chunk").coalesce(1).write.mode("append").parquet(landing)
        if chunk in (2, 5):
            streams.run_to_end(lambda: streams.lab_rollup_stream(spark, landing, items, out, ckpt, compact_every=2))
    got = streams.lab_rollup_tables(spark, out).rollup.current()
    assert_same_rows(got.toPandas(), co.lab_rollup(labs, items).toPandas())


def test_bucketed_keyed_table_reads_only_touched_buckets(spark, tmp_out):
    from pyspark.sql import types as T

    from wardflow.sources.keyed import KeyedTable

    schema = T.StructType.fromDDL("k bigint, v string")
    t = KeyedTable(spark, os.path.join(tmp_out, "bt"), "k", schema, buckets=4)
    rows = [(i, f"v{i}") for i in range(40)]
    t.write(spark.createDataFrame(rows, schema), 0)
    t.write(spark.createDataFrame([(3, "new")], schema), 1)
    t.compact(1)
    touched = spark.createDataFrame([(3,)], "k bigint")
    buckets = t.touched_buckets(touched)
    assert len(buckets) == 1
    part = {r["k"]: r["v"] for r in t.current(only_buckets=buckets).collect()}
    assert part[3] == "new" and 0 < len(part) < 40
    full = {r["k"]: r["v"] for r in t.current().collect()}
    assert len(full) == 40 and full[3] == "new"
    assert {k: v for k, v in full.items() if k in part} == part


def test_unflagged_labs_count_as_not_abnormal(spark):
    labs = spark.createDataFrame(
        [(1, 7, 5, None), (2, 7, 5, None), (2, 7, 5, None), (3, 8, 5, "abnormal"), (4, 8, 5, "delta")],
        "row_id bigint, hadm_id bigint, itemid bigint, flag string",
    ).withColumn("charttime", F.lit("2130-01-01").cast("timestamp_ntz"))
    items = spark.createDataFrame([(5, "Glucose")], "itemid bigint, label string")
    got = {r["hadm_id"]: (r["abnormal_lab_count"], r["total_labs"]) for r in co.lab_rollup(labs, items).collect()}
    assert got == {7: (0, 2), 8: (1, 2)}


def _features(spark, rows):
    return spark.createDataFrame(rows, "subject_id bigint, hadm_id bigint, split string, text_chars bigint, indicators map<string,int>")


def test_split_report_lists_empty_splits(spark):
    from wardflow.operators import split

    got = split.split_report(_features(spark, [(1, 1, "train", 5, {"adm_A": 1})]), names=["adm_A"]).collect()
    assert {r["split"]: (r["rows"], r["patients"], r["adm_means"]["adm_A"]) for r in got} == {
        "train": (1, 1, 1.0), "val": (0, 0, None), "test": (0, 0, None), "all": (1, 1, 1.0)
    }


def test_pack_refuses_a_split_without_a_feature(spark, tmp_out):
    rows = [(1, 1, "train", 5, {"ins_A": 1}), (2, 2, "val", None, {"ins_A": 1})]
    texts = spark.createDataFrame([(1, "a"), (2, "b")], "hadm_id bigint, cleaned_text string")
    with pytest.raises(ValueError, match="lacks features"):
        model.pack_dataset(_features(spark, rows), texts, tmp_out)


def test_model_files_keep_case_variants_and_empty_splits(spark, tmp_out):
    hot = [{"ins_A": 1, "ins_a": 0, "ins_B, \"b\"": 0}, {"ins_A": 0, "ins_a": 1, "ins_B, \"b\"": 0}, {"ins_A": 0, "ins_a": 0, "ins_B, \"b\"": 1}]
    rows = [(i, i, "train" if i < 2 else "val", i, hot[i]) for i in range(3)]
    awkward = ['comma, "quote"', "back\\slash\\", None]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(awkward)], "hadm_id bigint, cleaned_text string")
    run = model.pack_dataset(_features(spark, rows), texts, tmp_out)
    back = {r["hadm_id"]: r for r in model.read_model_csv(spark, run).collect()}
    assert [back[i]["cleaned_text"] for i in range(3)] == awkward
    assert [back[i]["split"] for i in range(3)] == ["train", "train", "val"]
    assert back[0]["indicators"] == {"ins_A": 1.0, "ins_a": -1.0, "ins_B, \"b\"": 0.0}
    assert {r["hadm_id"]: r["indicators"] for r in run.packed.collect()} == {i: r["indicators"] for i, r in back.items()}
    order = spark.read.json(f"{tmp_out}/reports/feature_order").collect()
    assert {r["feature"]: r["csv_column"] for r in order}["ins_a"] == "ins_a~2"
    (header,) = spark.read.text(run.paths["csv_test"]).collect()
    assert header[0].startswith("subject_id,hadm_id,split,cleaned_text,text_chars,ins_A")


def test_new_admissions_do_not_change_each_other(spark, tmp_out):
    from wardflow.operators.notes import Lexicon
    from wardflow.plans import reuse

    def cleaned(rows):
        whole = [(i, i, g, "WHITE", "Private", None, None, t, 50, "Pain. " * (10 + n), 60 + n, 10 + n, None, 4, 1, 1, "4019") for i, g, t, n in rows]
        kinds = dict.fromkeys(("gender", "ethnicity", "insurance", "language", "marital_status", "admission_type", "cleaned_text", "lab_summary", "top_diagnoses"), "string")
        return spark.createDataFrame(whole, ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in clean.CLEANED_COLUMNS))

    lexicon = Lexicon({"symptom": ("pain",)})
    reuse.fit_features(cleaned([(1, "F", "URGENT", 0), (2, "M", "URGENT", 2), (3, "M", "URGENT", 4)]), lexicon, tmp_out)
    fitted = reuse.load_features(spark, tmp_out)
    new = [(7, "F", "URGENT", 2), (8, None, "ELECTIVE", 4)]
    packed = lambda rows: {r["hadm_id"]: r for r in reuse.pack_admissions(cleaned(rows), lexicon, fitted).collect()}
    both, one = packed(new), packed(new[1:])
    assert both[8] == one[8] and set(both) == {7, 8}
    assert both[7]["text_chars"] == 0.0 and both[8]["text_chars"] == pytest.approx(1.5**0.5)
    assert both[8]["total_labs"] == 0.0 and both[8]["kw_symptoms"] == pytest.approx(1.5**0.5)
    # The third gender is unknown to the vocabulary: both indicators are 0 before scaling.
    assert both[7]["indicators"]["gender_F"] == pytest.approx(2**0.5)
    assert both[8]["indicators"]["gender_F"] == pytest.approx(-(0.5**0.5)) and both[8]["indicators"]["gender_M"] == pytest.approx(-(2**0.5))
    assert both[8]["indicators"]["adm_URGENT"] == 0.0


def test_split_stratifies_from_indicators_alone(spark, tmp_out):
    rows = [(p, p, 5, {"adm_A": int(p % 2), "adm_B": int(p % 2 == 0)}) for p in range(40)]
    feats = spark.createDataFrame(rows, "subject_id bigint, hadm_id bigint, text_chars bigint, indicators map<string,int>")
    labels = spark.createDataFrame([(p, "A" if p % 2 else "B", 1) for p in range(40)], "subject_id bigint, label string, admissions bigint")
    alone = model.split_dataset(feats, os.path.join(tmp_out, "a"), stratify=True).assigned
    labelled = model.split_dataset(feats, os.path.join(tmp_out, "b"), labels=labels).assigned
    assert sorted(alone.select("hadm_id", "split").collect()) == sorted(labelled.select("hadm_id", "split").collect())
