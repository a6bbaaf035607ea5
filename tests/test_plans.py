"""Plan checks: the main queries run without Python in the task and without unpartitioned
windows, and scans read only the columns they need."""

from __future__ import annotations

import os
import re

import pytest

from wardflow.plans import queries as q

MAIN = [
    "note_text_features",
    "lab_rollup",
    "diagnosis_rollup",
    "longest_note_per_admission",
    "cohort_checks",
    "cleaned_checks",
    "lab_value_quantiles_approx",
    "distinct_keys_approx",
    "lab_item_abnormal_rates",
    "admission_demographics",
]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN)
def test_no_python_and_no_global_window(spark, sf_mid, name):
    plan = _plan(getattr(q, name)(spark, sf_mid))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), f"window without partitioning: {line.strip()[:200]}"


def test_lab_rollup_scan_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(q.lab_rollup(spark, sf_mid))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "labevents" in line]
    assert scans
    for line in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols <= {"row_id", "hadm_id", "itemid", "charttime", "flag"}
        assert "IsNotNull(hadm_id)" in line


def test_discharge_filter_reaches_the_scan(spark, sf_mid):
    plan = _plan(q.longest_note_per_admission(spark, sf_mid))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "noteevents" in line]
    assert any("EqualTo(category,Discharge summary)" in line for line in scans)
