"""Quality checks in eight dimensions, computed in a few passes.

1. A wide aggregate over the table: null, blank, negative, out-of-range,
   stale, future, ISO-text and end-before-start counts, min/max/mean/sigma,
   for every column the checks look at; beside it, one aggregate of only the
   exact distinct counts of id and text columns.
2. One more aggregate over only the columns that need pass-1 results:
   counts beyond the outlier fences, and distinct upper-cased values of
   low-cardinality text columns.
3. Duplicate rows: count hashes of whole rows, then group only rows whose
   hash repeats by their values.

Each pass yields one row. Check rows are produced from those rows with
``inline(array(struct(...)))`` and flagged ``emit`` when the check reports,
so the result never rescans the table per check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.config import QualityConfig
from trustscore.functions import (
    ISO_DATE_PREFIX, blank_sql, calendar_date_sql, col_ref, finite_sql, groupable, groupable_sql, missing_sql,
    nan_to_null_sql, pct_sql, q, score_sql, severity_sql, sql_num, sql_str,
)
from trustscore.operators.roles import ColumnRole, column_roles

ALL_RULES: tuple[str, ...] = (
    "null_rate", "blank_values", "duplicate_rows", "id_uniqueness", "negative_values", "age_range",
    "outliers", "staleness", "date_order", "case_variants", "date_as_text", "dead_column",
)
OPT_IN_RULES: tuple[str, ...] = ("non_numeric",)

RULE_DIMENSION: dict[str, str] = {
    "null_rate": "completeness",
    "blank_values": "empty_strings",
    "duplicate_rows": "uniqueness",
    "id_uniqueness": "uniqueness",
    "negative_values": "validity",
    "age_range": "validity",
    "outliers": "accuracy",
    "staleness": "timeliness",
    "date_order": "consistency",
    "case_variants": "consistency",
    "date_as_text": "schema",
    "non_numeric": "schema",
    "dead_column": "schema",
}

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("severity", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("bad_count", T.LongType()),
    T.StructField("bad_pct", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("non_null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("uniqueness_pct", T.DoubleType()),
    T.StructField("duplicate_groups", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("mean_value", T.DoubleType()),
    T.StructField("std_value", T.DoubleType()),
    T.StructField("min_date", T.DateType()),
    T.StructField("max_date", T.DateType()),
    T.StructField("future_count", T.LongType()),
])
CHECK_COLUMNS = [f.name for f in CHECK_SCHEMA.fields]


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString().upper()


# Raw fields of a check before its verdict is derived; anything not given is null.
RAW_FIELDS: tuple[tuple[str, str], ...] = (
    ("bad_count", "BIGINT"), ("non_null_count", "BIGINT"), ("distinct_count", "BIGINT"),
    ("duplicate_groups", "BIGINT"), ("min_value", "DOUBLE"), ("max_value", "DOUBLE"),
    ("mean_value", "DOUBLE"), ("std_value", "DOUBLE"), ("min_date", "DATE"), ("max_date", "DATE"),
    ("future_count", "BIGINT"),
)

# Checks per projection when check rows are unfolded from a one-row aggregate.
# Keeps each generated method well under the JVM's 64 KB limit at any table width.
STRUCTS_PER_PROJECTION = 48


def raw_check_struct(rule: str, column_name: str | None, **fields: str) -> str:
    """One check as SQL ``named_struct`` text of raw counts; the verdict is derived later, once."""
    unknown = set(fields) - {n for n, _ in RAW_FIELDS}
    if unknown:
        raise ValueError(f"unknown check fields: {sorted(unknown)}")
    body = [f"'rule', {sql_str(rule)}", f"'column_name', {sql_str(column_name)}"]
    body += [f"'{n}', CAST({fields.get(n, 'NULL')} AS {t})" for n, t in RAW_FIELDS]
    return "named_struct(" + ", ".join(body) + ")"


def _case(rule_values: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {sql_str(r)} THEN {v}" for r, v in rule_values.items())
    return f"CASE rule {whens} ELSE {default} END"


def derive_verdicts(raw: DataFrame, table_name: str | None, cfg: QualityConfig = QualityConfig()) -> DataFrame:
    """Check rows (``CHECK_SCHEMA`` plus ``emit``) from raw check rows with a ``total_rows`` column.

    The rules' thresholds, fixed severities and scores are one CASE per field,
    evaluated once per check row rather than spelled out for every column.
    """
    total = "total_rows"
    pct = pct_sql("bad_count", total)
    uniq = pct_sql("distinct_count", total)
    step1 = raw.selectExpr(
        "*",
        f"{_case({r: sql_str(d) for r, d in RULE_DIMENSION.items()}, 'NULL')} AS check_type",
        f"CASE WHEN rule = 'id_uniqueness' AND {total} > 0 THEN round(100.0D - {uniq}, 2) ELSE {pct} END AS bad_pct",
        f"CASE WHEN rule = 'id_uniqueness' THEN {uniq} END AS uniqueness_pct",
    )
    passed = _case({
        "null_rate": f"bad_pct < {sql_num(cfg.completeness_pass_pct)}",
        "blank_values": "bad_pct = 0.0D",
        "id_uniqueness": f"bad_pct < {sql_num(cfg.id_uniqueness_pass_pct)}",
        "staleness": f"(bad_pct <= {sql_num(cfg.stale_fail_pct)} AND future_count = 0)",
        "non_numeric": "bad_count = 0", "date_order": "bad_count = 0", "duplicate_rows": "bad_count = 0",
    }, "false")
    step2 = step1.selectExpr("*", f"{passed} AS passed")
    banded = severity_sql("bad_pct", cfg)
    sev = _case({"age_range": "'warning'", "case_variants": "'warning'", "date_as_text": "'info'",
                 "dead_column": "'critical'",
                 "staleness": f"CASE WHEN passed THEN 'pass' ELSE {banded} END"}, banded)
    score = _case({"age_range": sql_num(cfg.age_range_score), "case_variants": sql_num(cfg.case_score),
                   "date_as_text": sql_num(cfg.date_as_text_score),
                   "dead_column": sql_num(cfg.dead_column_score)}, score_sql("bad_pct"))
    emit = _case({
        "dead_column": f"{total} > 0 AND bad_pct = 100.0D",
        "negative_values": "bad_count > 0",
        "age_range": (f"coalesce(max_value > {sql_num(cfg.age_max)} OR "
                      f"min_value < {sql_num(cfg.age_min)}, false)"),
        "staleness": "non_null_count > 0",
        "date_as_text": "bad_count * 2 > non_null_count",
        "outliers": "bad_pct > 0.0D",
        "case_variants": "bad_count > 0",
    }, "true")
    message = ("concat(check_type, ':', rule, ' ', regexp_replace(CAST(CAST(bad_pct AS DECIMAL(20,2)) "
               "AS STRING), '\\\\.?0+$', ''), ' % bad')")
    derived = {
        "table_name": sql_str(table_name), "severity": sev, "score": score, "message": message,
        "total_rows": total,
    }
    cols = [f"CAST({derived.get(f.name, f.name)} AS {_sql_type(f.dataType)}) AS {f.name}" for f in CHECK_SCHEMA.fields]
    return step2.selectExpr(*cols, f"CAST({emit} AS BOOLEAN) AS emit")


def check_rows(agg: DataFrame, structs: list[str], table_name: str | None,
               cfg: QualityConfig = QualityConfig()) -> DataFrame:
    """Unfold raw check structs over a one-row aggregate with ``total_rows`` and derive their verdicts."""
    chunks = [structs[i:i + STRUCTS_PER_PROJECTION] for i in range(0, len(structs), STRUCTS_PER_PROJECTION)]
    raw = None
    for chunk in chunks:
        part = agg.selectExpr(f"CAST({'total_rows'} AS BIGINT) AS total_rows", f"inline(array({', '.join(chunk)}))")
        raw = part if raw is None else raw.unionByName(part)
    return derive_verdicts(raw, table_name, cfg)


def _name(r: ColumnRole, stat: str) -> str:
    return f"c{r.ordinal}__{stat}"


class TableChecks:
    """The quality checks of one table.

    ``rules`` limits the work to some checks; the aggregates are built only for
    the statistics those checks use. ``roles`` can replace the name-based
    roles, for instance to keep a foreign key out of the identifier check.
    """

    def __init__(self, df: DataFrame, table_name: str | None = None, cfg: QualityConfig = QualityConfig(),
                 rules: tuple[str, ...] | None = None, roles: list[ColumnRole] | None = None,
                 with_profile: bool = False):
        self.df = df
        # The column profile rides in the same passes: its statistics join the wide
        # aggregate and the distinct pass covers every column.
        self.with_profile = with_profile and not cfg.blank_as_null
        self.table_name = table_name
        self.cfg = cfg
        self.rules = tuple(rules) if rules is not None else ALL_RULES + (
            OPT_IN_RULES if cfg.declared_numeric else ())
        self.roles = roles or column_roles(df.schema, cfg.declared_numeric)
        self._pass1: DataFrame | None = None
        self._pass1_row = None
        self._distinct: dict[str, int] | None = None

    # -- candidates ------------------------------------------------------------------------------
    def _has(self, *rules: str) -> bool:
        return any(r in self.rules for r in rules)

    def _date_pair(self) -> tuple[ColumnRole, ColumnRole] | None:
        start = next((r for r in self.roles if r.is_start and "date" in r.name.lower()), None)
        end = next((r for r in self.roles if r.is_end and "date" in r.name.lower()), None)
        return (start, end) if start is not None and end is not None else None

    def _as_of(self) -> str:
        return f"DATE'{self.cfg.as_of.isoformat()}'" if self.cfg.as_of is not None else "current_date()"

    # -- pass 1 ----------------------------------------------------------------------------------
    def pass1_aggregates(self) -> list[str]:
        cfg = self.cfg
        aggs = ["count(1) AS total_rows"]
        as_of = self._as_of()
        for r in self.roles:
            c = q(r.name)
            dt = r.data_type
            missing = missing_sql(c, dt)
            if r.is_text and (cfg.blank_as_null or self._has("blank_values")):
                aggs.append(f"count_if({blank_sql(c)}) AS {_name(r, 'blank')}")
                if cfg.blank_as_null:
                    missing = f"({missing} OR {blank_sql(c)})"
            if self._has("null_rate", "dead_column"):
                aggs.append(f"count_if({missing}) AS {_name(r, 'null')}")
            if r.is_numeric:
                v = nan_to_null_sql(c, dt)
                if self._has("negative_values", "age_range"):
                    aggs += [f"CAST(min({v}) AS DOUBLE) AS {_name(r, 'min')}",
                             f"CAST(max({v}) AS DOUBLE) AS {_name(r, 'max')}"]
                if self._has("negative_values") and r.is_signed_measure:
                    aggs.append(f"count_if({v} < 0) AS {_name(r, 'neg')}")
                if self._has("age_range") and r.is_age:
                    aggs.append(f"count_if({v} > {sql_num(cfg.age_max)} OR {v} < {sql_num(cfg.age_min)}) "
                                f"AS {_name(r, 'agebad')}")
                if self._has("outliers"):
                    aggs += [f"CAST(avg({finite_sql(c, dt)}) AS DOUBLE) AS {_name(r, 'mean')}",
                             f"stddev_samp({finite_sql(c, dt)}) AS {_name(r, 'std')}"]
            if self._has("staleness") and r.is_date:
                d = calendar_date_sql(c, dt)
                aggs += [
                    f"count({d}) AS {_name(r, 'dnn')}",
                    f"min({d}) AS {_name(r, 'dmin')}",
                    f"max({d}) AS {_name(r, 'dmax')}",
                    f"count_if({d} < date_sub({as_of}, {int(cfg.stale_days)})) AS {_name(r, 'stale')}",
                    f"count_if({d} > {as_of}) AS {_name(r, 'future')}",
                ]
            if self._has("date_as_text") and r.is_date_text:
                aggs += [f"count({c}) AS {_name(r, 'textnn')}",
                         f"count_if({c} RLIKE '{ISO_DATE_PREFIX}') AS {_name(r, 'iso')}"]
            if self._has("non_numeric") and r.is_declared_numeric:
                t = f"trim({c})"
                aggs.append(f"count_if({c} IS NOT NULL AND {t} <> '' AND NOT {t} RLIKE '{NUMBER_PATTERN}') "
                            f"AS {_name(r, 'nonnum')}")
        pair = self._date_pair() if self._has("date_order") else None
        if pair is not None:
            s, e = pair
            sd = calendar_date_sql(q(s.name), s.data_type)
            ed = calendar_date_sql(q(e.name), e.data_type)
            aggs.append(f"count_if({ed} < {sd}) AS order_bad")
        return aggs

    def _distinct_columns(self) -> list[ColumnRole]:
        return [r for r in self.roles if self.with_profile
                or (self._has("id_uniqueness") and r.is_id) or (self._has("case_variants") and r.is_text)]

    def distinct_counts(self) -> dict[str, int]:
        """Exact distinct non-null values of the id and text columns, from one distinct-only aggregate.

        Kept apart from the wide aggregate: Spark expands each row once per
        distinct count, and other aggregates in the same ``agg`` would ride
        along through that expansion. The result is one number per column.
        """
        if self._distinct is None:
            from trustscore.operators.profile import distinct_chunks, distinct_value_sql
            self._distinct = {}
            for chunk in distinct_chunks(self._distinct_columns()):
                row = self.df.agg(*[F.expr(f"count(DISTINCT {distinct_value_sql(r)})")
                                    .alias(_name(r, "distinct")) for r in chunk]).first()
                self._distinct.update({r.name: int(row[_name(r, "distinct")]) for r in chunk})
        return self._distinct

    def _all_aggregates(self) -> list[str]:
        aggs = self.pass1_aggregates()
        if self.with_profile:
            from trustscore.operators.profile import ProfileOptions, profile_aggregate_sql
            aggs = aggs + profile_aggregate_sql(self.roles, ProfileOptions(distinct="none"))
        unique: dict[str, str] = {}
        for e in aggs:
            unique.setdefault(e.rsplit(" AS ", 1)[1], e)
        return list(unique.values())

    def pass1(self) -> DataFrame:
        """The one-row wide aggregate, cached: later passes and the check rows reuse it."""
        if self._pass1 is None:
            self._pass1 = self.df.agg(*[F.expr(e) for e in self._all_aggregates()]).persist()
        return self._pass1

    def profile(self) -> DataFrame:
        """The column profile from the check passes (no scan of its own); needs ``with_profile``."""
        from trustscore.operators.profile import ProfileOptions, profile_from_aggregate
        if not self.with_profile:
            raise ValueError("TableChecks was built without with_profile")
        counts = self.distinct_counts()
        spark = self.df.sparkSession
        distinct = spark.createDataFrame([(r.ordinal, counts[r.name]) for r in self.roles],
                                         "ordinal int, distinct_count bigint")
        return profile_from_aggregate(self.pass1(), self.roles, self.table_name, ProfileOptions(), distinct)

    def pass1_row(self):
        if self._pass1_row is None:
            self._pass1_row = self.pass1().first()
        return self._pass1_row

    def pass1_structs(self) -> list[str]:
        out: list[str] = []
        for r in self.roles:
            if self._has("null_rate"):
                out.append(raw_check_struct("null_rate", r.name, bad_count=_name(r, "null")))
            if self._has("dead_column"):
                out.append(raw_check_struct("dead_column", r.name, bad_count=_name(r, "null")))
            if self._has("blank_values") and not r.is_numeric:
                out.append(raw_check_struct("blank_values", r.name,
                                            bad_count=_name(r, "blank") if r.is_text else "0"))
            if self._has("id_uniqueness") and r.is_id:
                distinct = str(self.distinct_counts()[r.name])
                out.append(raw_check_struct("id_uniqueness", r.name, bad_count=f"total_rows - {distinct}",
                                            distinct_count=distinct))
            if self._has("negative_values") and r.is_signed_measure:
                out.append(raw_check_struct("negative_values", r.name, bad_count=_name(r, "neg"),
                                            min_value=_name(r, "min")))
            if self._has("age_range") and r.is_age:
                out.append(raw_check_struct("age_range", r.name, bad_count=_name(r, "agebad"),
                                            min_value=_name(r, "min"), max_value=_name(r, "max")))
            if self._has("staleness") and r.is_date:
                out.append(raw_check_struct("staleness", r.name, bad_count=_name(r, "stale"),
                                            non_null_count=_name(r, "dnn"), min_date=_name(r, "dmin"),
                                            max_date=_name(r, "dmax"), future_count=_name(r, "future")))
            if self._has("date_as_text") and r.is_date_text:
                out.append(raw_check_struct("date_as_text", r.name, bad_count=_name(r, "iso"),
                                            non_null_count=_name(r, "textnn")))
            if self._has("non_numeric") and r.is_declared_numeric:
                out.append(raw_check_struct("non_numeric", r.name, bad_count=_name(r, "nonnum")))
        pair = self._date_pair() if self._has("date_order") else None
        if pair is not None:
            out.append(raw_check_struct("date_order", f"{pair[0].name} → {pair[1].name}", bad_count="order_bad"))
        return out

    # -- pass 2 ----------------------------------------------------------------------------------
    def _outlier_fences(self) -> dict[str, tuple[float, float]]:
        if not self._has("outliers"):
            return {}
        row = self.pass1_row()
        fences = {}
        for r in self.roles:
            if not r.is_numeric:
                continue
            mean, std = row[_name(r, "mean")], row[_name(r, "std")]
            if mean is None or std is None:
                continue
            m, s = _half_up(mean, 4), _half_up(std, 4)
            if s > 0 and math.isfinite(abs(m) + self.cfg.outlier_sigmas * s):
                fences[r.name] = (m, s)
        return fences

    def _case_candidates(self) -> list[ColumnRole]:
        if not self._has("case_variants"):
            return []
        counts = self.distinct_counts()
        cfg = self.cfg
        return [r for r in self.roles if r.is_text
                and cfg.case_min_distinct <= counts[r.name] <= cfg.case_max_distinct]

    def pass2(self) -> DataFrame | None:
        """Outlier counts and upper-cased distinct counts, reading only the columns involved."""
        fences = self._outlier_fences()
        case = self._case_candidates()
        if not fences and not case:
            return None
        k = self.cfg.outlier_sigmas
        aggs = ["count(1) AS total_rows"]
        for r in self.roles:
            if r.name in fences:
                m, s = fences[r.name]
                v = f"CAST({nan_to_null_sql(q(r.name), r.data_type)} AS DOUBLE)"
                aggs.append(f"count_if({v} > {sql_num(m + k * s)} OR {v} < {sql_num(m - k * s)}) "
                            f"AS {_name(r, 'outl')}")
        for r in case:
            aggs.append(f"count(DISTINCT upper({q(r.name)})) AS {_name(r, 'udistinct')}")
        return self.df.agg(*[F.expr(e) for e in aggs])

    def pass2_structs(self) -> list[str]:
        fences = self._outlier_fences()
        case = self._case_candidates()
        out = []
        for r in self.roles:
            if r.name in fences:
                m, s = fences[r.name]
                out.append(raw_check_struct("outliers", r.name, bad_count=_name(r, "outl"),
                                            mean_value=sql_num(m), std_value=sql_num(s)))
        for r in case:
            d = self.distinct_counts()[r.name]
            out.append(raw_check_struct("case_variants", r.name, bad_count=f"{d} - {_name(r, 'udistinct')}",
                                        distinct_count=str(d)))
        return out

    # -- pass 3 ----------------------------------------------------------------------------------
    def duplicate_aggregate(self) -> DataFrame:
        return duplicate_summary(self.df)

    def duplicate_structs(self) -> list[str]:
        return [raw_check_struct("duplicate_rows", None, bad_count="surplus_rows",
                                 duplicate_groups="duplicate_groups")]

    # -- all -------------------------------------------------------------------------------------
    def results(self, include_silent: bool = False) -> DataFrame:
        """All check rows of the table; silent rows only with ``include_silent``."""
        parts = []
        s1 = self.pass1_structs()
        if s1:
            parts.append(check_rows(self.pass1(), s1, self.table_name, self.cfg))
        p2 = self.pass2()
        if p2 is not None:
            s2 = self.pass2_structs()
            if s2:
                parts.append(check_rows(p2.persist(), s2, self.table_name, self.cfg))
        if self._has("duplicate_rows"):
            parts.append(check_rows(self.duplicate_aggregate().persist(), self.duplicate_structs(),
                                    self.table_name, self.cfg))
        if not parts:
            empty = self.df.sparkSession.createDataFrame([], CHECK_SCHEMA)
            return empty if not include_silent else empty.withColumn("emit", F.lit(True))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if not include_silent:
            return out.filter("emit").drop("emit")
        return out


def _half_up(x: float, scale: int) -> float:
    """Half-up rounding of a double at its shortest decimal form (as Spark's ``round``)."""
    from decimal import ROUND_HALF_UP, Decimal
    if not math.isfinite(x) or abs(x) >= 2**53:  # no decimals to round
        return x
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: total rows, groups of identical rows, and surplus copies ``sum(n - 1)``.

    Rows are identical when every column is equal, nulls equal to nulls. They are counted by two independent
    64-bit hashes of all columns: the table is read once, each row shuffles 16 bytes, and a group of any size sends one partial
    count per task. Two different rows count as equal with a chance below 1e-14 in a table of a trillion rows.
    """
    keys = []
    for f in df.schema.fields:  # hashes pass over nulls and brackets, so these are spelled out
        value = groupable(col_ref(f.name), f.dataType)
        keys += [value.isNull(), F.to_json(value) if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else value]
    # The second hash starts from another state, so rows that collide in one differ in the other.
    groups = df.groupBy(F.xxhash64(*keys), F.xxhash64(F.lit("second"), *keys)).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )

