"""Column expressions shared by the operators.

Percentages are computed from exact counts in integer arithmetic, so that
"rounded half-up to 2 decimals" holds exactly, whatever the table size.
Everything returns a ``Column`` and stays inside Spark's generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustscore.config import GRADE_BANDS, LOWEST_GRADE, QualityConfig

_DEFAULT = QualityConfig()

ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_ref(name: str) -> Column:
    """Reference a column by its exact name, even with dots or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def pct_half_up(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half-up to 2 decimals; 0 when total is 0.

    Computed as integer hundredths, ``(20000 * count + total) div (2 * total)``.
    """
    c = count.cast("long")
    t = total.cast("long")
    hundredths = F.floor((c * F.lit(20000) + t) / (t * F.lit(2)))
    return F.when(t > 0, (hundredths / F.lit(100.0))).otherwise(F.lit(0.0)).cast("double")


def round_half_up(x: Column, scale: int) -> Column:
    """Half-up rounding of a double at its shortest decimal form, as a double."""
    return F.round(x.cast("double"), scale)


def severity(pct: Column, cfg: QualityConfig = _DEFAULT) -> Column:
    """Severity band of a bad percentage: critical, warning, info or pass."""
    return (
        F.when(pct >= F.lit(cfg.critical_pct), F.lit("critical"))
        .when(pct >= F.lit(cfg.warning_pct), F.lit("warning"))
        .when(pct > F.lit(cfg.info_pct), F.lit("info"))
        .otherwise(F.lit("pass"))
    )


def penalty_score(pct: Column) -> Column:
    """``max(0, 100 - pct ** 1.2)`` rounded half-up to 2 decimals."""
    return F.round(F.greatest(F.lit(0.0), F.lit(100.0) - F.pow(pct.cast("double"), F.lit(1.2))), 2)


def grade(overall: Column) -> Column:
    """Grade label of an overall score."""
    expr = None
    for bound, label in GRADE_BANDS:
        expr = (F.when(overall >= F.lit(bound), F.lit(label)) if expr is None
                else expr.when(overall >= F.lit(bound), F.lit(label)))
    return expr.otherwise(F.lit(LOWEST_GRADE))


def nan_to_null(c: Column, data_type: T.DataType) -> Column:
    """Treat NaN as missing in floating columns; other types pass through."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(data_type)).otherwise(c)
    return c


def finite_or_null(c: Column, data_type: T.DataType) -> Column:
    """Treat NaN and infinities as missing in floating columns."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        d = c.cast("double")
        return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)
    return c.cast("double")


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """Null, or NaN in a floating column."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay (Spark's ``trim``)."""
    return F.trim(c)


def is_blank(c: Column) -> Column:
    """A present text value that is empty once spaces are trimmed."""
    return c.isNotNull() & (trim_spaces(c) == F.lit(""))


def parse_iso_date(c: Column) -> Column:
    """A text ``yyyy-MM-dd`` calendar date as a date; anything else is null."""
    s = c.cast("string")
    return F.when(s.rlike(ISO_DATE_FULL), F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))).cast("date")


def calendar_date(c: Column, data_type: T.DataType) -> Column:
    """The calendar date of a date, timestamp or ISO date text column."""
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return parse_iso_date(c)


def is_numeric_type(data_type: T.DataType) -> bool:
    """Integer, decimal and floating types; booleans are not numeric."""
    return isinstance(data_type, T.NumericType)


def is_temporal_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType))


def groupable(c: Column, data_type: T.DataType) -> Column:
    """A form of the column that Spark can group and count distinct.

    Maps are not comparable, so they are replaced by their entries sorted by key.
    NaN in floating columns is treated as missing.
    """
    if isinstance(data_type, T.MapType):
        return F.array_sort(F.map_entries(c))
    return nan_to_null(c, data_type)


_TOKEN_SPLIT = re.compile(r"[^0-9a-z]+")


def name_tokens(name: str) -> list[str]:
    """Lower-cased name split on '_' and any other non-alphanumeric character."""
    return [t for t in _TOKEN_SPLIT.split(name.lower()) if t]


# -- SQL expression text ---------------------------------------------------------------------------
# Wide tables need hundreds of expressions. Built as SQL text, each costs one
# parse in the JVM instead of one round trip per operator from Python.

def q(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(value: str | None) -> str:
    """A Python string as a SQL string literal (NULL for None)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_num(value: float | int) -> str:
    """A number as a SQL literal; floats become exact double literals."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return f"{float(value)!r}D"


def sql_null(type_name: str) -> str:
    return f"CAST(NULL AS {type_name})"


def pct_sql(count: str, total: str) -> str:
    """``100 * count / total`` rounded half-up to 2 decimals in integer arithmetic; 0 when total is 0."""
    return (f"CAST(CASE WHEN ({total}) > 0 THEN (({count}) * 20000 + ({total})) div (({total}) * 2) / 100.0 "
            f"ELSE 0.0 END AS DOUBLE)")


def severity_sql(pct: str, cfg: QualityConfig = _DEFAULT) -> str:
    return (f"CASE WHEN ({pct}) >= {sql_num(cfg.critical_pct)} THEN 'critical' "
            f"WHEN ({pct}) >= {sql_num(cfg.warning_pct)} THEN 'warning' "
            f"WHEN ({pct}) > {sql_num(cfg.info_pct)} THEN 'info' ELSE 'pass' END")


def score_sql(pct: str) -> str:
    return f"round(greatest(0.0D, 100.0D - pow(CAST(({pct}) AS DOUBLE), 1.2D)), 2)"


def is_float_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def missing_sql(c: str, data_type: T.DataType) -> str:
    return f"({c} IS NULL OR isnan({c}))" if is_float_type(data_type) else f"({c} IS NULL)"


def nan_to_null_sql(c: str, data_type: T.DataType) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if is_float_type(data_type) else c


def finite_sql(c: str, data_type: T.DataType) -> str:
    if is_float_type(data_type):
        return (f"(CASE WHEN isnan({c}) OR abs({c}) = double('Infinity') THEN NULL "
                f"ELSE CAST({c} AS DOUBLE) END)")
    return f"CAST({c} AS DOUBLE)"


def blank_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) = '')"


def groupable_sql(c: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.MapType):
        return f"array_sort(map_entries({c}))"
    return nan_to_null_sql(c, data_type)


def short_key_sql(c: str) -> str:
    """A text value to count distinct values by: long texts are replaced by a 128-bit hash, so that they are not shuffled.

    The leading NUL keeps hashes apart from short texts that look like one.
    """
    return f"(CASE WHEN octet_length({c}) > 64 THEN concat('\\0', hex(xxhash64({c})), ':', hex(xxhash64(1, {c}))) ELSE {c} END)"


def iso_date_sql(c: str) -> str:
    s = f"CAST({c} AS STRING)"
    return (f"CAST(CASE WHEN {s} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
            f"THEN try_to_timestamp({s}, 'yyyy-MM-dd') END AS DATE)")


def calendar_date_sql(c: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return f"to_date({c})"
    return iso_date_sql(c)
