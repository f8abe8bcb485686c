"""Jobs over the stored tables agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from lapak.plans import change_jobs, jobs
from lapak.plans.oracles import ORACLE_SQL
from lapak.schemas import SNAPSHOT_TABLES
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = rows_of(getattr(jobs if hasattr(jobs, name) else change_jobs, name)(spark, root))
    want = duck_rows(ORACLE_SQL[name], root, list(SNAPSHOT_TABLES))
    assert len(got) == len(want)
    assert got == want


def test_entry_finds_the_provider_near_the_origin(spark, sf001):
    rows = jobs.near_origin_entry(spark, sf001).collect()
    assert rows, "a provider lies within 200 m of the origin"
    assert rows[0]["rank"] == 1
    assert all(r["distance"] <= 2000 for r in rows)
    assert [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)
