"""Profiles on the test tables: sketch estimates against exact counts."""

from __future__ import annotations

import pytest

from tests.helpers import data_root
from trustscore.operators import profile
from trustscore.sources import tables as src


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent_and_exact_when_small(spark, scale):
    df = src.read_table(spark, str(data_root() / scale), "payments")
    exact = {r["column_name"]: r["distinct_count"] for r in profile.distinct_stats(df).collect()}
    approx = {r["column_name"]: r for r in profile.approx_distinct_profile(df).collect()}
    nulls = {r["column_name"]: r["null_count"] for r in profile.null_stats(df).collect()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        got = approx[c]["approx_distinct"]
        if n < 100:
            assert got == n, c
        else:
            assert abs(got - n) <= 0.05 * n, c
        assert approx[c]["null_count"] == nulls[c]


def test_incremental_profile_is_idempotent_and_equals_full_profile(spark, scratch):
    from pyspark.sql import functions as F

    from trustscore.streaming.profile_store import merged_profile, update_profile_store
    df = src.read_table(spark, str(data_root() / "odd"), "payments")
    month = F.date_format("received_at", "yyyy-MM")
    store = f"{scratch}/profile"
    first = [r[0] for r in df.select(month).distinct().orderBy(month).limit(1).collect()][0]
    update_profile_store(df, month, store)
    update_profile_store(df.filter(month == F.lit(first)), month, store)
    got = {r["column_name"]: (r["total_rows"], r["null_count"], r["min_value"], r["max_value"], r["mean_value"])
           for r in merged_profile(spark, store).collect()}
    full = {r["column_name"]: (r["total_rows"], r["null_count"], r["min_value"], r["max_value"], r["mean_value"])
            for r in profile.table_profile(df).collect()}
    assert got.keys() == full.keys()
    for c in full:
        assert got[c][:4] == full[c][:4], c
        if full[c][4] is not None:
            assert abs(got[c][4] - full[c][4]) <= 1e-4 * max(1.0, abs(full[c][4])), c


def test_column_roles_on_the_business_tables(spark):
    from trustscore.plans import jobs
    roles = {(r["table_name"], r["column_name"]): r for r in jobs.column_roles(spark, str(data_root() / "sf0.001")).collect()}
    assert not roles[("shop_orders", "status")]["is_date"] and not roles[("payments", "category")]["is_date"]
    assert roles[("shoppers", "lifetime_value")]["is_date"] and roles[("payments", "payer_id")]["is_id"]
    assert roles[("staff", "contract_start_date")]["is_start"] and roles[("staff", "contract_end_date")]["is_end"]
    assert roles[("staff", "age")]["is_age"] and roles[("staff", "salary")]["is_signed_measure"]
    assert not roles[("shoppers", "age")]["is_age"]
    assert roles[("payments", "received_at")]["is_date"] and not roles[("payments", "amount")]["is_date"]


def test_describe_schema_matches_each_table(spark):
    from trustscore.plans import jobs
    source = str(data_root() / "sf0.001")
    rows = jobs.describe_schema(spark, source).collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    assert sorted(by_table) == sorted(jobs.PROJECT_TABLES)
    allowed = {"bigint", "double", "string", "boolean", "date", "timestamp_ntz", "binary"}
    for name, cols in by_table.items():
        df = src.read_table(spark, source, name)
        cols.sort(key=lambda r: r["ordinal"])
        assert [c["column_name"] for c in cols] == df.columns
        assert [c["ordinal"] for c in cols] == list(range(1, len(df.columns) + 1))
        assert [c["data_type"] for c in cols] == [t for _, t in df.dtypes]
        assert [c["nullable"] for c in cols] == [f.nullable for f in df.schema.fields]
        for c in cols:
            assert c["data_type"] in allowed
            assert c["is_numeric"] == (c["data_type"] in ("bigint", "double"))
            assert c["is_text"] == (c["data_type"] == "string")
            assert c["is_temporal"] == (c["data_type"] in ("date", "timestamp_ntz"))


def test_profiles_of_many_tables_are_made_in_groups(spark, monkeypatch):
    from trustscore.operators import profile
    tables = {f"t{i}": spark.range(i).selectExpr("id", "cast(id AS string) AS s") for i in range(5)}
    want = sorted(map(str, profile.profile_tables(tables).collect()))
    monkeypatch.setattr(profile, "TABLES_PER_JOB", 2)
    grouped = profile.profile_tables(tables)
    assert sorted(map(str, grouped.collect())) == want and len(want) == 10
    assert "Aggregate" not in grouped._jdf.queryExecution().toString()
