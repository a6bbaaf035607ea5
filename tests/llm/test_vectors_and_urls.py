"""Vector and url operators against brute force on small tables with odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm.near_vectors import near_duplicate_vectors
from wardflow.llm.top_products import top_inner_products
from wardflow.llm.url_rules import judge_urls

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def _vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 16))
    rows = [base[i % 20] + 0.08 * (i % 4) * rng.normal(size=16) for i in range(200)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 20 // 10, "x") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16]
    rows += [(200 + i, v, 0, "x") for i, v in enumerate(odd)] + [(210, rows[0][1], None, "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_vector_links_equal_brute_force(spark):
    rows, table = _vectors(spark)
    points = np.array([r[1] for r in rows[:200]])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:200]])
    linked = (points @ points.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(200)
    for _ in range(200):
        root = np.minimum(root, np.where(linked, root, 999).min(axis=1))
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(200)] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(200)] == root.tolist()
    assert all(got[r[0]]["n_links"] == 0 and got[r[0]]["kept"] for r in rows[200:])


def test_top_products_equal_brute_force(spark):
    rows, table = _vectors(spark)
    known = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v, *_ in rows[:200]]
    known += [(202, np.zeros(16, int)), (210, known[0][1])]
    want = []
    for i, q in known:
        if i % 10 == 0:
            best = sorted((-int(q @ v), j) for j, v in known if j != i)[:10]
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    found = top_inner_products(table, F.col("vec_id") % 10 == 0, query_block=7)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_longest_url_rule_wins(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.org", "/x")]
    cases = {
        "http://EXAMPLE.net/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://m.example.net/de/": ("m.example.net", "/de/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "ftp://b.a.org/xyz#/q": ("b.a.org", "/xyz", "a.org/x", "block"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    assert top_inner_products(none, F.lit(True)).count() == 0
