"""Every job that has reference SQL must return the same rows as DuckDB running it.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows and
repeated keys.
"""

import pytest

from pulseboard import jobs
from tests.frames import SQL_DIR, compare

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    assert df.limit(1).count() == 1, "an empty result cannot show agreement"
    problems = compare(df, data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert not problems, "\n".join(problems)
