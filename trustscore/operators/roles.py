"""Column roles: which checks apply to which column.

Roles come from a column's type and its name. Short keywords (``id``, ``at``,
``age``, ``start``, ``end``) must be whole name tokens, so that ``status``
is not a timestamp, ``page_id`` is not an age and ``paid`` is not an id.
Longer keywords stay substrings, so ``lifetime_value`` counts as a date-like
name. Callers can override any role explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trustscore.config import AGE_NAME_WORDS, DATE_NAME_WORDS, DATE_TEXT_NAME_WORDS, SIGNED_MEASURE_WORDS
from trustscore.functions import is_numeric_type, is_temporal_type, name_tokens


@dataclass(frozen=True)
class ColumnRole:
    name: str
    ordinal: int
    data_type: T.DataType
    is_numeric: bool
    is_text: bool
    is_temporal: bool
    is_id: bool
    is_signed_measure: bool
    is_age: bool
    is_date: bool
    is_start: bool
    is_end: bool
    is_date_text: bool
    is_declared_numeric: bool = False


def role_of(field: T.StructField, ordinal: int, declared_numeric: tuple[str, ...] = ()) -> ColumnRole:
    name = field.name
    lower = name.lower()
    tokens = name_tokens(name)
    dt = field.dataType
    numeric = is_numeric_type(dt)
    text = isinstance(dt, T.StringType)
    temporal = is_temporal_type(dt)
    is_date = temporal or (text and (any(w in lower for w in DATE_NAME_WORDS) or "at" in tokens))
    return ColumnRole(
        name=name,
        ordinal=ordinal,
        data_type=dt,
        is_numeric=numeric,
        is_text=text,
        is_temporal=temporal,
        is_id="id" in tokens,
        is_signed_measure=numeric and (any(w in lower for w in SIGNED_MEASURE_WORDS) or "age" in tokens),
        is_age=numeric and ("age" in tokens or any(w in lower for w in AGE_NAME_WORDS)),
        is_date=is_date,
        is_start=is_date and "start" in tokens,
        is_end=is_date and "end" in tokens,
        is_date_text=text and any(w in lower for w in DATE_TEXT_NAME_WORDS),
        is_declared_numeric=text and name in declared_numeric,
    )


def column_roles(schema: T.StructType, declared_numeric: tuple[str, ...] = (),
                 overrides: dict[str, dict[str, bool]] | None = None) -> list[ColumnRole]:
    """Roles of every top-level column, in table order.

    ``overrides`` maps a column name to role flags to force, for instance
    ``{"customer_id": {"is_id": False}}`` to keep a foreign key out of the
    identifier check.
    """
    roles = [role_of(f, i + 1, declared_numeric) for i, f in enumerate(schema.fields)]
    if overrides:
        roles = [replace(r, **overrides.get(r.name, {})) for r in roles]
    return roles


ROLE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("is_id", T.BooleanType(), False),
    T.StructField("is_signed_measure", T.BooleanType(), False),
    T.StructField("is_age", T.BooleanType(), False),
    T.StructField("is_date", T.BooleanType(), False),
    T.StructField("is_start", T.BooleanType(), False),
    T.StructField("is_end", T.BooleanType(), False),
])


def roles_table(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) with its name-based roles.

    Built from the schemas alone: the size is the number of columns, not rows.
    """
    rows = []
    for table_name, df in tables.items():
        for r in column_roles(df.schema):
            rows.append((table_name, r.name, r.is_id, r.is_signed_measure, r.is_age,
                         r.is_date, r.is_start, r.is_end))
    return spark.createDataFrame(rows, ROLE_SCHEMA)
