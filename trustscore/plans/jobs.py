"""Ready-made jobs over a source folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables, reads the
tables it works on, runs one operator of the library and returns a
DataFrame with a fixed set of columns. Jobs that store results write them
under the cluster's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustscore.config import QualityConfig
from trustscore.functions import parse_iso_date
from trustscore.operators import drift, history, investigate, links, profile, references, scoring
from trustscore.operators.checks import TableChecks
from trustscore.operators.quarantine import quarantine, write_quarantine
from trustscore.operators.roles import roles_table
from trustscore.sources import sinks, tables as src, uploads
from trustscore.streaming import profile_store

PROJECT_TABLES = ["payments", "shop_orders", "products", "merchants", "staff", "shoppers",
                  "check_history", "query_log", "upload_lines"]
SHARED_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
                 "documents", "embeddings", "pages", "benchmark", "labels", "conversations"]
TIMELINESS_AS_OF = _dt.date(2026, 7, 1)

CHECK_OUT = ["column_name", "check_type", "bad_count", "bad_pct", "passed", "severity", "score"]


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return src.read_table(spark, source_dir, name)


def _checks(df: DataFrame, rules: tuple[str, ...], cfg: QualityConfig = QualityConfig(),
            table_name: str | None = None) -> DataFrame:
    return TableChecks(df, table_name, cfg, rules).results()


# -- quality checks -------------------------------------------------------------------------------

def check_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of nulls per column of the order table, judged against the 5 % bar."""
    return _checks(_t(spark, source_dir, "shop_orders"), ("null_rate",)).select(*CHECK_OUT)


def check_completeness_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness of the customer CSV export, where blank text also counts as missing."""
    cfg = QualityConfig(blank_as_null=True)
    return _checks(_t(spark, source_dir, "shoppers"), ("null_rate",), cfg).select(*CHECK_OUT)


def check_empty_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present-but-blank values per text column of the catalogue."""
    return _checks(_t(spark, source_dir, "products"), ("blank_values",)).select(*CHECK_OUT)


def check_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical customer rows and the surplus copies they hold."""
    return _checks(_t(spark, source_dir, "shoppers"), ("duplicate_rows",)).select(
        "check_type", "duplicate_groups", "bad_count", "bad_pct", "passed", "severity", "score")


def document_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated document texts: the duplicate check on one projected column of a large table."""
    docs = _t(spark, source_dir, "documents").select("text")
    return _checks(docs, ("duplicate_rows",)).select(
        "total_rows", "duplicate_groups", "bad_count", "bad_pct", "passed", "severity", "score")


def check_id_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifier columns of payments that do not hold a distinct value on every row."""
    return _checks(_t(spark, source_dir, "payments"), ("id_uniqueness",)).select(
        "column_name", "check_type", "uniqueness_pct", "bad_count", "bad_pct", "passed", "severity", "score")


def check_negative_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order measures (quantity, price) that hold negative values."""
    return _checks(_t(spark, source_dir, "shop_orders"), ("negative_values",)).select(
        "column_name", "check_type", "bad_count", "bad_pct", "min_value", "passed", "severity", "score")


def check_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff age columns outside 0-120."""
    return _checks(_t(spark, source_dir, "staff"), ("age_range",)).select(
        "column_name", "check_type", "min_value", "max_value", "bad_count", "passed", "severity", "score")


def check_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment values beyond four standard deviations from the mean."""
    return _checks(_t(spark, source_dir, "payments"), ("outliers",)).select(
        "column_name", "check_type", "mean_value", "std_value", "bad_count", "bad_pct", "passed", "severity",
        "score")


def check_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stale and future dates per staff date column, as of 2026-07-01."""
    cfg = QualityConfig(as_of=TIMELINESS_AS_OF)
    return _checks(_t(spark, source_dir, "staff"), ("staleness",), cfg).select(
        "column_name", "check_type", "min_date", "max_date", F.col("bad_count").alias("stale_count"),
        F.col("bad_pct").alias("stale_pct"), "future_count", "passed", "severity", "score")


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff contracts that end before they start."""
    return _checks(_t(spark, source_dir, "staff"), ("date_order",)).select(*CHECK_OUT)


def check_case_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-cardinality order columns whose values differ only by letter case."""
    return _checks(_t(spark, source_dir, "shop_orders"), ("case_variants",)).select(
        "column_name", "check_type", "distinct_count", "bad_count", "passed", "severity", "score")


def check_date_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment text columns named like dates that mostly hold ISO dates."""
    return _checks(_t(spark, source_dir, "payments"), ("date_as_text",)).select(
        "column_name", "check_type", "non_null_count", "bad_count", "passed", "severity", "score")


def check_non_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer text columns declared numeric (age, lifetime value) that hold non-numbers."""
    cfg = QualityConfig(declared_numeric=("age", "lifetime_value"))
    return _checks(_t(spark, source_dir, "shoppers"), ("non_numeric",), cfg).select(*CHECK_OUT)


def check_dead_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the staff and merchant tables that hold no values at all."""
    parts = [_checks(_t(spark, source_dir, n), ("dead_column",), table_name=n) for n in ("staff", "merchants")]
    return parts[0].unionByName(parts[1]).select(
        "table_name", "column_name", "check_type", F.col("bad_pct").alias("null_pct"), "passed", "severity",
        "score")


def ship_before_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items shipped before their order was placed (a consistency check across two tables).

    A left join keeps every line item in the denominator; only matched items
    can be bad. Both sides are shuffled on the order key once.
    """
    from trustscore.operators.checks import check_rows, raw_check_struct
    li = _t(spark, source_dir, "lineitem").select("l_orderkey", "l_shipdate")
    od = _t(spark, source_dir, "orders").select("o_orderkey", "o_orderdate")
    joined = li.join(od, li["l_orderkey"] == od["o_orderkey"], "left")
    agg = joined.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("l_shipdate") < F.col("o_orderdate")).alias("bad"))
    s = raw_check_struct("date_order", "l_shipdate → o_orderdate", bad_count="bad")
    return check_rows(agg, [s], None).select(
        "check_type", "total_rows", "bad_count", "bad_pct", "passed", "severity", "score")


REFERENCES = [
    references.Reference("payments", "payer_id", "shoppers", "customer_id"),
    references.Reference("payments", "merchant", "merchants", "merchant_code"),
    references.Reference("shop_orders", "customer_id", "shoppers", "customer_id"),
    references.Reference("shop_orders", "product_id", "products", "product_id"),
]


def reference_integrity_check(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Payments and orders that name a customer, merchant or product which does not exist.

    The rows themselves are written below ``out``, one table per reference.
    """
    tabs = src.read_tables(spark, source_dir, ["payments", "shop_orders", "shoppers", "merchants", "products"])
    missing = references.missing_values(tabs, REFERENCES)
    references.write_orphans(tabs, REFERENCES, out or sinks.work_path(spark, "without-partner"), missing)
    return references.reference_checks(tabs, REFERENCES, missing=missing)


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers registered under several ids, linked through shared e-mail addresses or phone numbers."""
    shared = {"email": F.lower(F.trim("email")), "phone": F.trim("phone")}
    return links.identity_groups(_t(spark, source_dir, "shoppers"), "customer_id", shared).withColumnRenamed("id", "customer_id")


# -- profiles -------------------------------------------------------------------------------------

def null_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and missing values per payments column."""
    return profile.null_stats(_t(spark, source_dir, "payments"))


def blank_aware_null_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values of the customer export, counting blank text as missing."""
    return profile.blank_aware_null_stats(_t(spark, source_dir, "shoppers"))


def distinct_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct values per order column."""
    return profile.distinct_stats(_t(spark, source_dir, "shop_orders"))


def numeric_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, maximum and mean of the staff table's numeric columns."""
    return profile.numeric_stats(_t(spark, source_dir, "staff"))


def stddev_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample standard deviation of the payments table's numeric columns."""
    return profile.stddev_stats(_t(spark, source_dir, "payments"))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full column profile of the order table."""
    return profile.table_profile(_t(spark, source_dir, "shop_orders"), "shop_orders").select(
        *profile.PROFILE_COLUMNS)


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct estimates per payments column."""
    return profile.approx_distinct_profile(_t(spark, source_dir, "payments"))


def profile_shared_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the fourteen shared tables, array columns included, in one job."""
    prof = profile.profile_tables(src.read_tables(spark, source_dir, SHARED_TABLES))
    return prof.select("table_name", "column_name", "data_type", "total_rows", "null_count", "null_pct",
                       "distinct_count", "min_value", "max_value", "mean_value")


def top_null_columns(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The columns with the highest share of nulls across payments, orders and staff."""
    tabs = src.read_tables(spark, source_dir, ["payments", "shop_orders", "staff"])
    prof = profile.profile_tables(tabs, profile.ProfileOptions(distinct="none"))
    ranked = investigate._ranked(
        prof.select("table_name", "column_name", "null_pct"),
        [F.col("null_pct").desc(), F.col("column_name").desc(), F.col("table_name").desc()], k)
    return ranked.select("rank", "table_name", "column_name", "null_pct")


def column_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name-based roles of every column of the six business tables."""
    names = ["payments", "shop_orders", "products", "merchants", "staff", "shoppers"]
    return roles_table(spark, src.read_tables(spark, source_dir, names))


def describe_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and nullability of every column of the source's tables."""
    return src.describe_schema(spark, src.read_tables(spark, source_dir, PROJECT_TABLES))


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source's tables with their row and column counts."""
    return src.table_inventory(src.read_tables(spark, source_dir, PROJECT_TABLES))


# -- saved runs -----------------------------------------------------------------------------------

def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "check_history")


def run_scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard of every saved run."""
    return scoring.run_scorecards(_history(spark, source_dir))


def dimension_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per saved run and dimension: checks and mean score."""
    return scoring.dimension_scores(_history(spark, source_dir))


def issue_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed critical and warning checks of every saved run as issue lines."""
    return scoring.issue_list(_history(spark, source_dir))


def filter_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved critical completeness checks."""
    out = scoring.filter_checks(_history(spark, source_dir), "completeness", "critical")
    return out.select("run_id", "table_name", "check_type", "rule", "column_name", "passed", "severity", "score",
                      "bad_count", "message")


def checks_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved checks of each run in display order."""
    return scoring.checks_by_severity(_history(spark, source_dir))


def weakest_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each saved run's dimensions from weakest to strongest."""
    return scoring.weakest_dimensions(_history(spark, source_dir))


def multi_table_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables ranked by their latest saved overall score."""
    return history.multi_table_scorecard(_history(spark, source_dir))


def score_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall score of each table run after run."""
    return history.score_trend(_history(spark, source_dir))


def score_drop_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose overall score fell 10 points or more from the table's previous run."""
    return history.score_drop_alerts(_history(spark, source_dir))


def check_flapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks that switch between pass and fail across runs."""
    return history.check_flapping(_history(spark, source_dir))


def report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved runs, newest first."""
    return history.report_history(_history(spark, source_dir))


def latest_scorecard_upsert(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Merge the latest run of each table into a stored scorecard table and return the stored table."""
    store = store or sinks.work_path(spark, "latest-scorecards")
    incoming = history.latest_runs(_history(spark, source_dir))
    version, current = sinks.latest_version(spark, store)
    merged = history.merge_latest_scorecards(current, incoming)
    sinks.write_version(merged, store, version + 1)
    _, stored = sinks.latest_version(spark, store)
    return stored.select("table_name", "run_id", "profiled_at", "row_count", "overall_score", "grade")


def save_check_results(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Store every saved check row in a report store partitioned by table and run; read it back."""
    store = store or sinks.work_path(spark, "report-store")
    rows = _history(spark, source_dir)
    sinks.save_check_rows(rows, store)
    return sinks.read_check_rows(spark, store, rows.schema)


# -- investigation --------------------------------------------------------------------------------

def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five orders."""
    return investigate.preview_rows(_t(spark, source_dir, "shop_orders"), 5, ["order_id"])


def null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without a customer."""
    return investigate.null_rows(_t(spark, source_dir, "shop_orders"), "customer_id", 100, ["order_id"])


def any_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a null in any column."""
    return investigate.any_null_rows(_t(spark, source_dir, "shop_orders"), 100, ["order_id"])


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows that occur more than once."""
    return investigate.duplicate_rows(_t(spark, source_dir, "shoppers"))


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments in total, flagged, and distinct transactions."""
    return investigate.count_rows(_t(spark, source_dir, "payments"), F.col("is_flagged") == 1, "transaction_id",
                                  "flagged_rows", "distinct_transactions")


def column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, minimum and maximum payment amount."""
    return investigate.column_summary(_t(spark, source_dir, "payments"), "amount").select(
        "n", "avg_amount", "min_amount", "max_amount")


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty merchants with most payments."""
    return investigate.value_counts(_t(spark, source_dir, "payments"), "merchant", 20)


def negative_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with a negative amount."""
    return investigate.negative_rows(_t(spark, source_dir, "payments"), "amount", 100,
                                     ["transaction_id", "received_at"])


def grouped_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment amount per category as stored."""
    return investigate.grouped_measure(_t(spark, source_dir, "payments"), "category", "amount")


def top_k_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest payments."""
    return investigate.top_k_rows(_t(spark, source_dir, "payments"), "amount", 10,
                                  ["transaction_id", "received_at"])


def filter_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders placed in 2024."""
    return investigate.filter_rows(_t(spark, source_dir, "shop_orders"), {"status": "completed"},
                                   ("order_date", 2024))


def hot_payer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How concentrated payments are on the ten busiest payers."""
    out = investigate.group_share(_t(spark, source_dir, "payments"), "payer_id", "amount", 10)
    return out.select("rank", "payer_id", "rows", "row_pct", "amount_sum")


def late_arrival_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late payments land after their transaction date, per transaction month."""
    return investigate.lag_by_month(_t(spark, source_dir, "payments"), "transaction_date", "received_at")


ORDER_RULES_DOC = "null_customer, negative_quantity, negative_price, ship_before_order"


def offending_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that break a row-level rule, with the rules they break."""
    df = _t(spark, source_dir, "shop_orders")
    rules = {
        "null_customer": F.col("customer_id").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "negative_price": F.col("unit_price") < 0,
        "ship_before_order": parse_iso_date(F.col("ship_date")) < parse_iso_date(F.col("order_date")),
    }
    return investigate.rule_violations(df, rules, ["order_id"])


PAYMENT_CURRENCIES = ("USD", "EUR", "GBP")


def payment_rules() -> dict:
    """Row-level rules of landed payments (replays are decided across rows)."""
    amount = F.col("amount")
    return {
        "null_payer": F.col("payer_id").isNull(),
        "bad_amount": amount.isNull() | F.isnan(amount) | (amount < 0),
        "bad_date": parse_iso_date(F.col("transaction_date")).isNull(),
        "bad_currency": ~F.coalesce(F.col("currency").isin(*PAYMENT_CURRENCIES), F.lit(False)),
    }


def payments_quarantine(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Split payments into clean and quarantined tables; one row per payment with status and reasons."""
    out = out or sinks.work_path(spark, "payments-quarantine")
    result = quarantine(_t(spark, source_dir, "payments"), payment_rules())
    write_quarantine(result, out)
    return sinks.read_stored(spark, out, result.schema).select("transaction_id", "received_at", "status", "reasons")


def value_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formats of every text column of payments and of the customer export, to spot mixed ones."""
    parts = [investigate.value_formats(_t(spark, source_dir, n)).select(F.lit(n).alias("table_name"), "*") for n in ("payments", "shoppers")]
    return parts[0].union(parts[1])


# -- uploads --------------------------------------------------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "upload_lines")


def csv_encoding_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text encoding of each uploaded file."""
    return uploads.file_encodings(_lines(spark, source_dir)).select("file_name", "encoding", "has_bom", "line_count")


def csv_header_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, clash-free column names of each uploaded file's header."""
    return uploads.header_names(uploads.decoded_lines(_lines(spark, source_dir)))


def csv_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell of every uploaded data line."""
    return uploads.csv_cells(uploads.decoded_lines(_lines(spark, source_dir)))


def csv_type_infer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred type of each uploaded column."""
    lines = _lines(spark, source_dir)
    enc = uploads.file_encodings(lines).persist()
    decoded = uploads.decoded_lines(lines, enc)
    return uploads.infer_types(uploads.csv_cells(decoded), uploads.header_names(decoded), enc)


def csv_folder_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each uploaded file as a table named after the file."""
    return uploads.folder_tables(_lines(spark, source_dir))


def profile_uploaded_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of every uploaded file: decoded, parsed, named and typed, in one job."""
    lines = _lines(spark, source_dir)
    enc = uploads.file_encodings(lines).persist()
    decoded = uploads.decoded_lines(lines, enc)
    headers = uploads.header_names(decoded).persist()
    cells = uploads.csv_cells(decoded)
    types = uploads.infer_types(cells, headers, enc)
    return uploads.upload_column_profile(cells, headers, types)


def materialize_uploads(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Store each uploaded file as its own typed table; return the catalogue of written tables."""
    out = out or sinks.work_path(spark, "uploads")
    return uploads.materialize_uploads(spark, _lines(spark, source_dir), f"{out}/_staging", f"{out}/tables")


def profile_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of every CSV file of a folder, each file read as its own typed table. No files give no rows."""
    from trustscore.sources.csv_files import read_csv_folder
    tabs = read_csv_folder(spark, folder)
    if not tabs:
        return spark.createDataFrame([], "table_name string, column_name string, ordinal int, data_type string, total_rows long, null_count long, "
                                         "null_pct double, distinct_count long, min_value double, max_value double, mean_value double")
    prof = profile.profile_tables(tabs)
    return prof.select("table_name", "column_name", "ordinal", "data_type", "total_rows", "null_count", "null_pct",
                       "distinct_count", "min_value", "max_value", "mean_value")


# -- SQL ------------------------------------------------------------------------------------------

def sql_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which logged SQL texts may run read-only, and with what row limit."""
    from trustscore.operators.sqlguard import guard_queries
    return guard_queries(spark, _t(spark, source_dir, "query_log"))


SEGMENT_PAYMENTS = """
SELECT m.merchant_code, m.merchant_name, count(*) AS payment_rows, sum(p.amount) AS amount_sum
FROM payments p JOIN merchants m ON p.merchant = m.merchant_code
WHERE m.segment = :segment AND p.amount >= :min_amount AND NOT isnan(p.amount) AND p.received_at >= :since
GROUP BY m.merchant_code, m.merchant_name
"""


def query_with_parameters(spark: SparkSession, source_dir: str, segment: str = "Travel", min_amount: float = 1000.0,
                          since: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Large payments to the merchants of a segment since a day, by one query whose values are passed beside its text."""
    from trustscore.operators.sqlguard import answer_query
    args = {"segment": segment, "min_amount": min_amount, "since": since}
    return answer_query(spark, SEGMENT_PAYMENTS, args, src.read_tables(spark, source_dir, ["payments", "merchants"]))


def run_logged_queries(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Run every accepted logged query over the source's tables with its row limit."""
    from trustscore.operators.sqlguard import run_logged_queries as run
    names = ["payments", "shop_orders", "products", "merchants", "staff", "shoppers"]
    out = out or sinks.work_path(spark, "logged-queries")
    return run(spark, _t(spark, source_dir, "query_log"), src.read_tables(spark, source_dir, names), out)


def export_query_csv(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Export the order table as headed CSV and read it back with its schema."""
    out = out or sinks.work_path(spark, "export")
    df = _t(spark, source_dir, "shop_orders")
    sinks.export_csv(df, out)
    return sinks.read_exported_csv(spark, out, df.schema)


# -- landings -------------------------------------------------------------------------------------

def _summarised_payments(spark: SparkSession, source_dir: str, store: str | None) -> str:
    """Summarise payments month by month of arrival. Returns the store's path."""
    store = store or sinks.work_path(spark, "payments-profile")
    profile_store.summarise_landings(_t(spark, source_dir, "payments"), "received_at", store)
    return store


def incremental_profile_merge(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Profile payments month by month of arrival into a stored profile, then read the merged profile."""
    merged = profile_store.merged_profile(spark, _summarised_payments(spark, source_dir, store))
    return merged.select("column_name", "total_rows", "null_count", "min_value", "max_value", "mean_value")


def trailing_year_profile(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """For every month, the profile of the payments of the last twelve months, from monthly summaries."""
    return profile_store.trailing_profile(spark, _summarised_payments(spark, source_dir, store))


def monthly_profile_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How missing values and means of every payments column moved from one landing month to the next."""
    return drift.monthly_drift(_t(spark, source_dir, "payments"), "received_at")


# -- whole runs -----------------------------------------------------------------------------------

def run_all_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quality check on the payments table, in four passes over it."""
    from trustscore.plans.pipeline import check_table
    return check_table(_t(spark, source_dir, "payments"), "payments")


def profile_and_score_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile, check and score the order table; store checks and scorecard; return the scorecard."""
    from trustscore.plans.pipeline import profile_and_score
    run = profile_and_score(spark, _t(spark, source_dir, "shop_orders"), "shop_orders",
                            store=sinks.work_path(spark, "quality-run"), source_name=source_dir)
    return run.scorecard


def score_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every business table of the source and rank them best to worst."""
    from trustscore.plans.pipeline import score_tables
    names = ["payments", "shop_orders", "products", "merchants", "staff", "shoppers"]
    return score_tables(spark, src.read_tables(spark, source_dir, names))


def quality_run_with_question(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the order table and answer one logged SQL question; the question may fail alone."""
    from trustscore.plans.pipeline import quality_run
    result = quality_run(spark, source_dir, "shop_orders",
                         question_sql="SELECT status, COUNT(*) AS n FROM shop_orders GROUP BY status",
                         store=sinks.work_path(spark, "quality-run"))
    return result.summary


__all__ = [name for name in dir() if not name.startswith("_")]
