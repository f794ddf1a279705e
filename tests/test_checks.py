"""Quality checks on small tables built here: each rule both fires and stays quiet, at its edges."""

from __future__ import annotations

import datetime as dt

import pytest

from trustscore.config import QualityConfig
from trustscore.operators import profile as prof
from trustscore.operators.checks import TableChecks


def checks(df, rules, cfg=QualityConfig(), name="t"):
    return {(r["rule"], r["column_name"]): r.asDict() for r in TableChecks(df, name, cfg, rules).results().collect()}


def nulls_table(spark, n_rows, n_null):
    rows = [(i, None if i < n_null else f"v{i}") for i in range(n_rows)]
    return spark.createDataFrame(rows, "id long, v string")


@pytest.mark.parametrize("n_null,pct,severity,passed", [
    (0, 0.0, "pass", True), (1, 0.5, "info", True), (10, 5.0, "warning", False), (60, 30.0, "critical", False),
])
def test_completeness_bands(spark, n_null, pct, severity, passed):
    got = checks(nulls_table(spark, 200, n_null), ("null_rate",))[("null_rate", "v")]
    assert got["bad_count"] == n_null and got["bad_pct"] == pct
    assert got["severity"] == severity and got["passed"] is passed
    assert got["score"] == round(max(0.0, 100 - pct ** 1.2), 2)


def test_completeness_half_up_rounding(spark):
    # 1 null in 8 rows is 12.5 %; 1 in 16 is 6.25 %; 1 in 3 is 33.333... %.
    for n, want in ((8, 12.5), (16, 6.25), (3, 33.33), (6, 16.67)):
        got = checks(nulls_table(spark, n, 1), ("null_rate",))[("null_rate", "v")]
        assert got["bad_pct"] == want


def test_nan_counts_as_null_but_blank_does_not(spark):
    df = spark.createDataFrame([(float("nan"), " "), (1.0, ""), (None, None), (2.0, "x")], "x double, s string")
    got = checks(df, ("null_rate",))
    assert got[("null_rate", "x")]["bad_count"] == 2
    assert got[("null_rate", "s")]["bad_count"] == 1
    csv = checks(df, ("null_rate",), QualityConfig(blank_as_null=True))
    assert csv[("null_rate", "s")]["bad_count"] == 3


def test_more_nulls_never_raise_the_score(spark):
    scores = [checks(nulls_table(spark, 50, k), ("null_rate",))[("null_rate", "v")]["score"] for k in range(0, 51, 5)]
    assert scores == sorted(scores, reverse=True)
    assert all(0.0 <= s <= 100.0 for s in scores)


def test_blank_values_count_space_only_text(spark):
    df = spark.createDataFrame([("  ",), ("",), ("\t",), (None,), ("a",)], "name string")
    got = checks(df, ("blank_values",))[("blank_values", "name")]
    assert got["bad_count"] == 2 and got["bad_pct"] == 40.0 and got["passed"] is False


def test_dead_column_only_when_all_null(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "id long, fax string, note string")
    got = checks(df, ("dead_column",))
    assert set(got) == {("dead_column", "fax")}
    assert got[("dead_column", "fax")]["severity"] == "critical" and got[("dead_column", "fax")]["score"] == 0.0
    empty = spark.createDataFrame([], "id long, fax string")
    assert checks(empty, ("dead_column",)) == {}


def test_duplicate_rows_nulls_group_together(spark):
    rows = [("a", None), ("a", None), ("a", None), ("b", "x"), ("b", "X"), ("c", "1")]
    got = checks(spark.createDataFrame(rows, "k string, v string"), ("duplicate_rows",))[("duplicate_rows", None)]
    assert got["duplicate_groups"] == 1 and got["bad_count"] == 2 and got["bad_pct"] == 33.33
    assert got["severity"] == "critical" and got["passed"] is False


def test_id_uniqueness_counts_nulls_and_repeats(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (4, "d")]
    got = checks(spark.createDataFrame(rows, "order_id long, paid string"), ("id_uniqueness",))
    assert set(got) == {("id_uniqueness", "order_id")}
    r = got[("id_uniqueness", "order_id")]
    assert r["uniqueness_pct"] == 50.0 and r["bad_pct"] == 50.0 and r["bad_count"] == 2


def test_age_range_edges(spark):
    ok = spark.createDataFrame([(0,), (120,), (None,)], "age long")
    assert checks(ok, ("age_range",)) == {}
    bad = spark.createDataFrame([(121,), (-1,), (30,)], "age long")
    r = checks(bad, ("age_range",))[("age_range", "age")]
    assert r["bad_count"] == 2 and r["severity"] == "warning" and r["score"] == 70.0
    assert checks(spark.createDataFrame([(200,)], "page_id long"), ("age_range",)) == {}


def test_negative_values_only_when_present(spark):
    df = spark.createDataFrame([(1.0, -2), (2.0, 3)], "unit_price double, quantity long")
    got = checks(df, ("negative_values",))
    assert set(got) == {("negative_values", "quantity")}
    assert got[("negative_values", "quantity")]["min_value"] == -2.0


def test_outliers_beyond_four_sigma(spark):
    rows = [(float(i % 10),) for i in range(2000)] + [(1000.0,)]
    got = checks(spark.createDataFrame(rows, "amount double"), ("outliers",))[("outliers", "amount")]
    assert got["bad_count"] == 1 and got["check_type"] == "accuracy" and got["passed"] is False
    flat = spark.createDataFrame([(5.0,)] * 20, "amount double")
    assert checks(flat, ("outliers",)) == {}


def test_timeliness_exact_year_is_not_stale(spark):
    as_of = dt.date(2026, 7, 1)
    rows = [(dt.date(2025, 7, 1),), (dt.date(2025, 6, 30),), (dt.date(2026, 7, 2),), (None,)]
    got = checks(spark.createDataFrame(rows, "hire_date date"), ("staleness",), QualityConfig(as_of=as_of))
    r = got[("staleness", "hire_date")]
    assert r["bad_count"] == 1 and r["future_count"] == 1 and r["passed"] is False
    assert r["min_date"] == dt.date(2025, 6, 30) and r["max_date"] == dt.date(2026, 7, 2)


def test_timeliness_reads_iso_text_and_skips_other_names(spark):
    rows = [("2020-01-01", "active"), ("01/02/2020", "x"), ("2026-02-30", "y")]
    got = checks(spark.createDataFrame(rows, "last_login string, status string"), ("staleness",),
                 QualityConfig(as_of=dt.date(2026, 7, 1)))
    assert set(got) == {("staleness", "last_login")}
    assert got[("staleness", "last_login")]["bad_count"] == 1


def test_date_order_pairs_start_and_end(spark):
    rows = [(dt.date(2024, 1, 2), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), dt.date(2024, 1, 1)), (None, None)]
    df = spark.createDataFrame(rows, "contract_start_date date, contract_end_date date")
    got = checks(df, ("date_order",))
    r = got[("date_order", "contract_start_date → contract_end_date")]
    assert r["bad_count"] == 1 and r["bad_pct"] == 33.33


@pytest.mark.parametrize("distinct,fires", [(2, True), (20, True), (21, False)])
def test_case_variants_cardinality_edges(spark, distinct, fires):
    values = ["A", "a"] + [f"v{i}" for i in range(distinct - 2)]
    df = spark.createDataFrame([(v,) for v in values], "status string")
    got = checks(df, ("case_variants",))
    assert (("case_variants", "status") in got) is fires
    if fires:
        assert got[("case_variants", "status")]["bad_count"] == 1


def test_case_variants_keep_spaces(spark):
    df = spark.createDataFrame([("completed",), (" completed",)], "status string")
    assert checks(df, ("case_variants",)) == {}


def test_date_as_text_needs_a_majority(spark):
    mostly = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("junk",)], "order_date string")
    assert ("date_as_text", "order_date") in checks(mostly, ("date_as_text",))
    half = spark.createDataFrame([("2024-01-01",), ("junk",)], "order_date string")
    assert checks(half, ("date_as_text",)) == {}


def test_non_numeric_is_opt_in(spark):
    rows = [("25.0",), ("N/A",), ("1,234.50",), (" 3 ",), ("",), (None,), ("-1e5",)]
    df = spark.createDataFrame(rows, "age string")
    assert checks(df, None) .get(("non_numeric", "age")) is None
    got = checks(df, ("non_numeric",), QualityConfig(declared_numeric=("age",)))[("non_numeric", "age")]
    assert got["bad_count"] == 2


def test_empty_table_checks_and_profile(spark):
    df = spark.createDataFrame([], "id long, name string, amount double")
    got = checks(df, None)
    assert all(r["bad_pct"] == 0.0 for r in got.values())
    p = prof.table_profile(df, "t").collect()
    assert len(p) == 3 and all(r["null_pct"] == 0.0 and r["total_rows"] == 0 for r in p)


def test_names_with_dots_and_backticks(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "`a.b` long, `we``ird` string")
    p = {r["column_name"]: r for r in prof.table_profile(df).collect()}
    assert p["a.b"]["distinct_count"] == 2 and p["we`ird"]["null_count"] == 1
    got = checks(df, ("null_rate",))
    assert got[("null_rate", "we`ird")]["bad_pct"] == 50.0


def test_wide_table_stays_one_scan(spark, scratch):
    cols = ", ".join(f"c{i} long" for i in range(120))
    df = spark.createDataFrame([tuple(range(120)), tuple(range(1, 121))], cols)
    path = f"{scratch}/wide"
    df.write.parquet(path)
    wide = spark.read.parquet(path)
    tc = TableChecks(wide, "wide", rules=("null_rate", "negative_values", "outliers"))
    plan = tc.pass1()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert len(tc.results().collect()) == 120
    assert "PythonUDF" not in tc.results()._jdf.queryExecution().executedPlan().toString()


def test_repartitioning_changes_nothing(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"s{i % 3}", float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, s string, x double")
    a = sorted(map(tuple, TableChecks(df, "t").results().collect()), key=str)
    b = sorted(map(tuple, TableChecks(df.repartition(7), "t").results().collect()), key=str)
    assert a == b


def test_duplicate_rows_tell_nulls_and_nesting_apart(spark):
    rows = [("a", None, [[1], [2]]), (None, "a", [[1], [2]]), ("a", None, [[1, 2]]), ("a", None, [[1], [None, 2]]),
            ("a", None, [[1], [2, None]]), ("a", "", None), ("a", None, None), ("a", None, [[1], [2]])]
    got = checks(spark.createDataFrame(rows, "k string, v string, w array<array<int>>"), ("duplicate_rows",))[("duplicate_rows", None)]
    assert (got["duplicate_groups"], got["bad_count"]) == (1, 1)


def test_duplicate_check_of_long_texts(spark):
    long_text = "word " * 5000
    rows = [(long_text,), (long_text,), (long_text + "x",), (None,), (None,), ("a",), ("b",), ("b",), ("b",)]
    df = spark.createDataFrame(rows, "text string")
    found = checks(df, ("duplicate_rows",))[("duplicate_rows", None)]
    assert found["duplicate_groups"] == 3 and found["bad_count"] == 4 and found["total_rows"] == 9


def test_outliers_among_infinite_and_huge_values(spark):
    rows = [(float(i % 5), 1e25 + i * 1e20, float("inf") if i == 7 else 1.0 + i % 2, 1e200 * (i % 3)) for i in range(400)] + [
        (1e6, 9e25, float("-inf"), 0.0)]
    df = spark.createDataFrame(rows, "a double, huge double, infinite double, vast double")
    found = checks(df, ("outliers",))
    assert {c: found[("outliers", c)]["bad_count"] for c in ("a", "huge", "infinite")} == {"a": 1, "huge": 1, "infinite": 2}
    assert TableChecks(df, "t").results().count() > 3


def test_profile_from_check_passes_equals_table_profile(spark):
    rows = [(i, None if i % 4 == 0 else f"s{i % 3}", float(i) if i % 5 else float("nan"), " " if i % 7 == 0 else "x")
            for i in range(200)]
    df = spark.createDataFrame(rows, "order_id long, status string, unit_price double, note string")
    tc = TableChecks(df, "t", with_profile=True)
    shared = sorted(map(tuple, tc.profile().select(*prof.PROFILE_COLUMNS).collect()), key=str)
    alone = sorted(map(tuple, prof.table_profile(df, "t").select(*prof.PROFILE_COLUMNS).collect()), key=str)
    assert shared == alone
    assert len(tc.results().collect()) > 0


def test_distinct_counts_on_a_wide_table_come_in_chunks(spark):
    from trustscore.operators.profile import DISTINCT_PER_PASS
    width = DISTINCT_PER_PASS * 2 + 3
    rows = [tuple((i * (c + 1)) % (c + 2) for c in range(width)) for i in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"c{c}_id long" for c in range(width)))
    got = {r["column_name"]: r["distinct_count"] for r in prof.distinct_stats(df).collect()}
    want = {f"c{c}_id": len({r[c] for r in rows}) for c in range(width)}
    assert got == want
    tc = TableChecks(df, "wide", rules=("id_uniqueness",))
    assert tc.distinct_counts() == want
