"""Monthly drift and trailing-year profiles against pandas."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tests.helpers import data_root
from trustscore.plans import jobs
from trustscore.streaming import profile_store


def payments(scale):
    df = pd.read_parquet(data_root() / scale / "payments.parquet")
    df["month"] = df["received_at"].dt.to_period("M")
    return df


def rounded(x, places):
    return None if x is None or math.isnan(x) else float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_from_month_to_month(spark, scale):
    df = payments(scale)
    got = {(r.month, r.column_name): r for r in jobs.monthly_profile_drift(spark, str(data_root() / scale)).collect()}
    columns = [c for c in df.columns if c != "month"]
    before = {}
    assert len(got) == len(columns) * df["month"].nunique()
    for month, rows in df.groupby("month"):
        for c in columns:
            r, n = got[month.start_time.date(), c], len(rows)
            pct = int((20000 * int(rows[c].isna().sum()) + n) // (2 * n))
            mean = rounded(rows[c].mean(), 4) if c in ("amount", "is_flagged") else None
            assert (r.total_rows, r.null_pct, r.distinct_count) == (n, pct / 100, rows[c].nunique())
            assert r.mean_value == pytest.approx(mean, rel=1e-9, abs=2e-4) if mean is not None else r.mean_value is None
            old_pct, old_mean = before.get(c, (None, None))
            assert r.null_pct_change == (None if old_pct is None else (pct - old_pct) / 100)
            if mean is None or old_mean is None:
                assert r.mean_change is None
            else:
                assert r.mean_change == pytest.approx(r.mean_value - old_mean)
            before[c] = pct, r.mean_value


def test_distinct_counts_do_not_repeat_rows(spark):
    drift = jobs.monthly_profile_drift(spark, str(data_root() / "sf0.001"))
    assert "Expand" not in drift._jdf.queryExecution().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trailing_year_after_reruns_in_any_order(spark, scratch, scale):
    df, source = payments(scale), spark.read.parquet(str(data_root() / scale / "payments.parquet"))
    months = profile_store.landing_months(source, "received_at")
    profile_store.summarise_landings(source.where(source.received_at > str(months[9])), "received_at", scratch)  # the first of them in part
    for month in months[9::-1]:
        profile_store.summarise_month(source, "received_at", month, scratch)
    got = {(r.month, r.column_name): r for r in profile_store.trailing_profile(spark, scratch).collect()}
    columns = [c for c in df.columns if c != "month"]
    assert len(got) == len(columns) * len(months)
    for month in df["month"].unique():
        rows = df[(df["month"] <= month) & (df["month"] > month - 12)]
        for c in columns:
            r, distinct = got[month.start_time.date(), c], rows[c].nunique()
            assert (r.total_rows, r.null_count) == (len(rows), rows[c].isna().sum())
            assert r.distinct_count == distinct if distinct < 100 else abs(r.distinct_count - distinct) <= 0.05 * distinct
            if c in ("amount", "is_flagged") and rows[c].notna().any():
                assert r.mean_value == pytest.approx(rows[c].mean())
                assert r.std_value == (pytest.approx(rows[c].std(), abs=1e-9) if rows[c].notna().sum() > 1 else None)
            else:
                assert r.mean_value is None and r.std_value is None


def test_moments_keep_their_digits(spark, scratch):
    values = 1e9 + np.random.default_rng(1).normal(size=600)
    rows = spark.createDataFrame([(float(v), f"2024-{1 + i % 3:02}-01 00:00:00") for i, v in enumerate(values)], "v double, s string")
    profile_store.summarise_landings(rows.selectExpr("v", "cast(s as timestamp_ntz) as at"), "at", scratch)
    row = profile_store.merged_profile(spark, scratch).where("column_name = 'v'").first()
    assert row.std_value == pytest.approx(values.std(ddof=1), rel=1e-6)


def test_empty_table(spark, scratch):
    rows = spark.createDataFrame([], "v double, at timestamp_ntz")
    profile_store.summarise_landings(rows, "at", scratch)
    assert profile_store.trailing_profile(spark, scratch).collect() == profile_store.merged_profile(spark, scratch).collect() == []
