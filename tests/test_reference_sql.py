"""Each job with a reference SQL file returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.helpers import SQL_DIR, assert_same_rows, data_root, duck
from trustscore.plans import jobs

CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    source = data_root() / scale
    if not source.exists():
        source = data_root().parent / scale
    if not source.exists():
        pytest.skip(f"no {scale} tables")
    con = duck(str(source))
    df = getattr(jobs, name)(spark, str(source))
    assert_same_rows(df, con, (SQL_DIR / f"{name}.sql").read_text())
