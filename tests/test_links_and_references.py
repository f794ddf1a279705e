"""Identity groups, references between tables and the join that deals large keys over tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_root
from trustscore.operators import links, references
from trustscore.operators.spread import join_per_key
from trustscore.plans import jobs


def plain_groups(rows):
    """id -> (smallest id of its group, group size), by merging sets."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, *values in rows:
        if i is None:
            continue
        for kind, v in enumerate(values):
            if v:
                a, b = root((0, i)), root((1, kind, v))
                parent[max(a, b)] = min(a, b)
        root((0, i))
    ids = {i for i, *_ in rows if i is not None}
    members = {}
    for i in ids:
        members.setdefault(root((0, i)), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


def grouped(spark, rows):
    df = spark.createDataFrame(rows, "id string, mail string, phone string").repartition(5)
    return {r.id: (r.group_id, r.group_size) for r in links.identity_groups(df, "id", {"mail": F.col("mail"), "phone": F.col("phone")}).collect()}


def test_chains_hubs_and_odd_rows(spark):
    rng = random.Random(7)
    chain = [(f"c{i:03}", f"m{i // 2}", f"p{(i + 1) // 2}") for i in range(120)]  # each linked to the next alone
    hub = [(f"h{i}", "shared", None) for i in range(1500)]
    loose = [(f"x{rng.randrange(200)}", rng.choice([None, "", f"u{rng.randrange(400)}"]), rng.choice([None, "", f"u{rng.randrange(400)}"])) for _ in range(300)]
    odd = [(None, "shared", "p3"), ("alone", None, None), ("Alone", "", ""), ("", "empty id", None)]
    rows = [*chain, *hub, *loose, *loose[:40], *odd]
    rng.shuffle(rows)
    want = plain_groups(rows)
    assert want["c119"] == ("c000", 120) and want["h7"][1] >= 1500
    assert grouped(spark, rows) == want
    assert grouped(spark, []) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_of_the_export(spark, scale):
    source = str(data_root() / scale)
    rows = spark.read.parquet(f"{source}/shoppers.parquet").select("customer_id", "email", "phone").collect()
    clean = lambda v: v.strip(" ") if v else v
    want = plain_groups([(i, clean(e).lower() if e else e, clean(p)) for i, e, p in rows])
    assert {r.customer_id: (r.group_id, r.group_size) for r in jobs.customer_identity_groups(spark, source).collect()} == want


def test_large_keys_are_dealt_over_tasks(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep every shuffle partition, to see its rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_per_key(rows, per_key, ["k"], F.col("id"), 30_000)
        assert sorted(map(tuple, joined.collect())) == sorted((0 if i % 3 == 0 else i, i, 29_997 if i % 3 == 0 else i) for i in range(30_000))
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(sizes) == 8 and sizes[-1] < 3 * sizes[4]


def test_rows_without_partner(spark, scratch):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None), (5, "B"), (5, "B")], "n int, key string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    ref = references.Reference("child", "key", "parent", "id")
    tables = {"child": child, "parent": parent}
    row = references.reference_checks(tables, [ref]).first()
    assert (row.bad_count, row.distinct_bad, row.bad_pct, row.passed, row.severity) == (4, 2, 66.67, False, "critical")
    path = references.write_orphans(tables, [ref], scratch)[ref]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(2, "b"), (3, "b"), (5, "B"), (5, "B")]
    empty = references.reference_checks({"child": child.limit(0), "parent": parent}, [ref]).first()
    assert (empty.bad_count, empty.bad_pct, empty.passed, empty.score) == (0, 0.0, True, 100.0)


def test_values_are_looked_up_once_per_reference(spark, monkeypatch):
    asked, look_up = [], references.referred_values
    monkeypatch.setattr(references, "referred_values", lambda child, parent, ref: asked.append(ref) or look_up(child, parent, ref))
    jobs.reference_integrity_check(spark, str(data_root() / "sf0.001")).collect()
    assert asked == jobs.REFERENCES


def test_many_missing_values(spark, scratch, monkeypatch):
    monkeypatch.setattr(references, "FEW_VALUES", 10)
    tables = {"child": spark.range(3000).selectExpr("id", "id % 100 AS key"), "parent": spark.range(60)}
    ref = references.Reference("child", "key", "parent", "id")
    path = references.write_orphans(tables, [ref], scratch)[ref]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(i, i % 100) for i in range(3000) if i % 100 >= 60]
