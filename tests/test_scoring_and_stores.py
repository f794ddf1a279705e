"""Scoring, saved-run history, stores, SQL acceptance, uploads and roles, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trustscore.operators import history, profile
from trustscore.operators.quarantine import quarantine
from trustscore.operators.roles import column_roles
from trustscore.operators.sequence import global_sequence, with_previous
from trustscore.sources import sinks
from trustscore.streaming.landing import replay_filter

HISTORY = ("run_id string, source_name string, table_name string, profiled_at timestamp_ntz, app_version string, "
           "row_count long, check_type string, rule string, column_name string, passed boolean, severity string, "
           "score double, bad_count long, message string")


def check_rows(spark, rows):
    """Saved check rows from (run_id, table, day, check_type, rule, column, passed, score)."""
    full = [(r, "src", t, dt.datetime(2026, 1, d), "1.1.0", 10, ct, rule, col, p, "pass" if p else "warning",
             s, 0, "m") for r, t, d, ct, rule, col, p, s in rows]
    return spark.createDataFrame(full, HISTORY)


def test_sequence_helpers_match_window_functions(spark):
    rows = [(f"k{i % 3}" if i % 11 else None, dt.datetime(2026, 1, 1 + i % 9, i % 5), f"r{i:03d}", i) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, run string, v long")
    got = with_previous(df, ["k"], ["at", "run"], F.to_date("at"), ["v"])
    w = Window.partitionBy("k").orderBy("at", "run")
    want = df.select("run", F.row_number().over(w).alias("seq"), F.lag("v").over(w).alias("pv"))
    a = sorted((r["run"], r["seq"], r["prev"]["v"] if r["prev"] else None) for r in got.collect())
    b = sorted((r["run"], r["seq"], r["pv"]) for r in want.collect())
    assert a == b
    numbered, total = global_sequence(df.repartition(5), [F.col("at").desc(), F.col("run")], "n")
    ranks = [r["run"] for r in numbered.orderBy("n").collect()]
    assert ranks == [r["run"] for r in df.orderBy(F.col("at").desc(), "run").collect()]
    assert total.first()["total"] == 120


def test_flapping_and_drops(spark):
    rows = [("r1", "t", 1, "completeness", "null_rate", "a", True, 100.0),
            ("r2", "t", 2, "completeness", "null_rate", "a", False, 50.0),
            ("r3", "t", 3, "completeness", "null_rate", "a", True, 95.0),
            ("r1", "t", 1, "uniqueness", "duplicate_rows", None, True, 100.0)]
    checks = check_rows(spark, rows)
    flap = {(r["rule"], r["column_name"]): r for r in history.check_flapping(checks).collect()}
    assert flap[("null_rate", "a")]["flips"] == 2 and flap[("null_rate", "a")]["last_passed"] is True
    assert flap[("duplicate_rows", None)]["runs"] == 1
    drops = history.score_drop_alerts(checks).collect()
    assert [(d["run_id"], d["previous_run_id"]) for d in drops] == [("r2", "r1")]


def test_latest_scorecard_merge_is_idempotent(spark, scratch):
    rows = [("r1", "t", 1, "completeness", "null_rate", "a", True, 80.0),
            ("r2", "t", 2, "completeness", "null_rate", "a", True, 90.0),
            ("r3", "u", 1, "completeness", "null_rate", "a", True, 70.0)]
    incoming = history.latest_runs(check_rows(spark, rows))
    store = f"{scratch}/latest"
    for _ in range(2):
        version, current = sinks.latest_version(spark, store)
        sinks.write_version(history.merge_latest_scorecards(current, incoming), store, version + 1)
    _, stored = sinks.latest_version(spark, store)
    assert sorted((r["table_name"], r["run_id"]) for r in stored.collect()) == [("t", "r2"), ("u", "r3")]
    older = history.latest_runs(check_rows(spark, rows[:1]))
    merged = history.merge_latest_scorecards(stored, older)
    assert sorted(r["run_id"] for r in merged.collect()) == ["r2", "r3"]


def test_report_store_rerun_replaces_runs(spark, scratch):
    rows = [("r1", "t", 1, "completeness", "null_rate", "a", True, 80.0),
            ("r2", "u", 1, "completeness", "null_rate", None, True, 90.0)]
    checks = check_rows(spark, rows)
    store = f"{scratch}/store"
    sinks.save_check_rows(checks, store)
    sinks.save_check_rows(checks.filter("run_id = 'r1'"), store)
    back = sinks.read_check_rows(spark, store, checks.schema)
    assert back.count() == 2
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, checks.collect()))


def test_export_round_trip_keeps_spaces_nulls_and_empty_strings(spark, scratch):
    rows = [(1, " a ", None, 1.5, dt.datetime(2026, 1, 1, 1, 2, 3, 456789)), (2, "", "x,\"y\"", float("nan"), None),
            (3, "line\nbreak", "", -0.25, dt.datetime(2020, 2, 29))]
    df = spark.createDataFrame(rows, "id long, s string, t string, d double, at timestamp_ntz")
    path = f"{scratch}/export"
    sinks.export_csv(df, path)
    with pytest.raises(Exception):
        sinks.export_csv(df, path)
    back = sinks.read_exported_csv(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_quarantine_exempts_one_copy(spark):
    rows = [("t1", "p", 5.0, "USD", "2024-01-01")] * 3 + [("t2", None, float("nan"), "usd", "2024-02-30")]
    df = spark.createDataFrame(rows, "transaction_id string, payer_id string, amount double, currency string, "
                                     "transaction_date string")
    rules = {"null_payer": F.col("payer_id").isNull(), "bad_currency": ~F.col("currency").isin("USD")}
    got = sorted((r["transaction_id"], tuple(r["reasons"])) for r in quarantine(df, rules).collect())
    assert got == [("t1", ()), ("t1", ("replay",)), ("t1", ("replay",)), ("t2", ("bad_currency", "null_payer"))]


def test_quarantine_keeps_every_copy_of_a_large_group(spark):
    df = spark.range(10_000).selectExpr("if(id < 9000, 'same', CAST(id AS STRING)) AS transaction_id")
    got = quarantine(df, {})
    assert got.count() == 10_000 and got.where("status = 'quarantined'").count() == 8999
    assert got.where("transaction_id <> 'same' AND status = 'clean'").count() == 1000


def test_stored_clean_table_has_each_transaction_once(spark, scratch):
    """Each landing repeats earlier rows; the stored table, not only the returned one, must hold them once."""
    schema = "transaction_id string, amount double"
    landings = [[("a", 1.0), ("b", 2.0), ("a", 1.0), (None, 5.0)], [("a", 1.0), ("c", 3.0), (None, 5.0)], []]
    expected = [{"a": 2, "b": 1}, {"a": 3, "b": 1, "c": 1}, {"a": 3, "b": 1, "c": 1}]
    for n, (rows, copies) in enumerate(zip(landings, expected), 1):
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/landing")
        clean = replay_filter(spark, f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/out")
        stored = [r.transaction_id for r in spark.read.parquet(f"{scratch}/out/clean").collect()]
        assert sorted(filter(None, stored)) == sorted(copies) and stored.count(None) == min(n, 2)
        assert {r.transaction_id: r.copies for r in clean.collect() if r.transaction_id} == copies


def test_approx_distinct_is_close_and_exact_when_small(spark):
    rows = [(i, f"s{i % 50}", float(i % 3000)) for i in range(20000)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    got = {r["column_name"]: r["approx_distinct"] for r in profile.approx_distinct_profile(df).collect()}
    assert got["s"] == 50 and got["x"] == 3000
    assert abs(got["id"] - 20000) <= 0.05 * 20000


def test_column_roles_use_whole_tokens(spark):
    df = spark.createDataFrame([], "status string, category string, lifetime_value string, payer_id string, "
                                   "page_id long, age long, paid long, contract_end_date date, created_at string")
    r = {x.name: x for x in column_roles(df.schema)}
    assert not r["status"].is_date and not r["category"].is_date and r["lifetime_value"].is_date
    assert r["payer_id"].is_id and not r["paid"].is_id
    assert not r["page_id"].is_age and r["age"].is_age and r["age"].is_signed_measure
    assert r["contract_end_date"].is_end and r["created_at"].is_date


def test_sources_open_folders_and_catalogs(spark, scratch):
    from trustscore.sources import tables as src
    folder = f"{scratch}/source"
    spark.createDataFrame([(1, "a")], "id long, s string").write.parquet(f"{folder}/alpha.parquet")
    spark.createDataFrame([], "x double").write.parquet(f"{folder}/Beta.parquet")
    opened = src.open_folder(spark, folder)
    assert sorted(opened) == ["Beta", "alpha"]
    inventory = {r["table_name"]: (r["row_count"], r["column_count"]) for r in src.table_inventory(opened).collect()}
    assert inventory == {"alpha": (1, 2), "beta": (0, 1)}
    opened["alpha"].createOrReplaceTempView("alpha_view")
    assert "alpha_view" in src.open_catalog(spark)


def test_interrupted_writes_stay_invisible(spark, scratch):
    rows = [("r1", "t", 1, "completeness", "null_rate", "a", True, 80.0)]
    checks = check_rows(spark, rows)
    store = f"{scratch}/store"
    sinks.save_check_rows(checks, store)
    # A write stopped halfway leaves its files in a hidden staging folder.
    check_rows(spark, [("r9", "t", 1, "completeness", "null_rate", "a", True, 1.0)]).write.parquet(
        f"{store}/.spark-staging-stopped/table_name=t/run_id=r9")
    assert [r["run_id"] for r in sinks.read_check_rows(spark, store, checks.schema).collect()] == ["r1"]
    versions = f"{scratch}/versions"
    sinks.write_version(checks.select("run_id"), versions, 1)
    checks.select("run_id").write.mode("overwrite").parquet(f"{versions}/v=00000002")
    import os
    os.remove(f"{versions}/v=00000002/_SUCCESS")
    version, current = sinks.latest_version(spark, versions)
    assert version == 1 and current.count() == 1


def test_folders_of_the_report_store_follow_writes_not_runs(spark, scratch):
    import os
    from concurrent.futures import ThreadPoolExecutor
    checks = check_rows(spark, [(f"r{i}", "t", 1, "completeness", "null_rate", "a", True, float(i)) for i in range(50)])
    store = f"{scratch}/store"
    sinks.save_check_rows(checks, store)
    assert len(os.listdir(store)) == 1
    with ThreadPoolExecutor(2) as pool:  # two writers at once
        list(pool.map(lambda r: sinks.save_check_rows(checks.filter(f"run_id = '{r}'").withColumn("score", F.lit(-1.0)), store), ["r1", "r2"]))
    changed = {r["run_id"]: r["score"] for r in sinks.read_check_rows(spark, store, checks.schema).collect()}
    assert len(changed) == 50 and changed["r1"] == changed["r2"] == -1 and changed["r3"] == 3


def test_exported_text_survives_byte_for_byte(spark, scratch):
    texts = ["\\N", "", None, " ", '""', '"', "a,b", "x\ny", "NULL", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    sinks.export_csv(df, f"{scratch}/csv")
    back = {r["i"]: r["s"] for r in sinks.read_exported_csv(spark, f"{scratch}/csv", df.schema).collect()}
    assert [back[i] for i in range(len(texts))] == texts
