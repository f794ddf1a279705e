"""Defaults that decide how checks are judged and how scores are weighted.

Every value here is a parameter: callers can pass their own ``QualityConfig``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The eight quality dimensions and their weights in the overall score (sum 100).
DIMENSION_WEIGHTS: dict[str, int] = {
    "completeness": 30,
    "uniqueness": 20,
    "validity": 15,
    "accuracy": 10,
    "timeliness": 10,
    "consistency": 10,
    "schema": 3,
    "empty_strings": 2,
}
DIMENSIONS: tuple[str, ...] = tuple(DIMENSION_WEIGHTS)

# Severity order for display: most severe first.
SEVERITY_ORDER: tuple[str, ...] = ("critical", "warning", "info", "pass")

# Grade bands on the overall score, highest first: (lower bound, grade).
GRADE_BANDS: tuple[tuple[float, str], ...] = (
    (90.0, "Excellent"),
    (75.0, "Good"),
    (60.0, "Fair"),
    (40.0, "Poor"),
)
LOWEST_GRADE = "Critical"

# Name keywords that give a column a role (matched on the lower-case name).
SIGNED_MEASURE_WORDS: tuple[str, ...] = ("price", "amount", "quantity", "qty", "salary", "cost", "revenue")
DATE_NAME_WORDS: tuple[str, ...] = ("date", "time", "updated", "created", "modified", "login", "timestamp")
DATE_TEXT_NAME_WORDS: tuple[str, ...] = ("date", "time", "created", "updated")
AGE_NAME_WORDS: tuple[str, ...] = ("years",)

# Missing-value tokens of a CSV cell (pandas' default set that the upload path honours).
CSV_MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "#NA", "<NA>",
)


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds of the quality checks.

    ``as_of`` fixes "today" for the timeliness check, so that a run is
    reproducible; ``None`` means the session's current date.
    """

    as_of: _dt.date | None = None
    stale_days: int = 365
    stale_fail_pct: float = 30.0
    completeness_pass_pct: float = 5.0
    id_uniqueness_pass_pct: float = 1.0
    outlier_sigmas: float = 4.0
    age_min: float = 0.0
    age_max: float = 120.0
    case_min_distinct: int = 2
    case_max_distinct: int = 20
    critical_pct: float = 30.0
    warning_pct: float = 5.0
    info_pct: float = 0.0
    age_range_score: float = 70.0
    case_score: float = 80.0
    date_as_text_score: float = 85.0
    dead_column_score: float = 0.0
    blank_as_null: bool = False
    declared_numeric: tuple[str, ...] = ()
    weights: dict[str, int] = field(default_factory=lambda: dict(DIMENSION_WEIGHTS))
