"""Each query with reference SQL returns the same multiset of rows as the
SQL run by DuckDB over the same tables, on the regular and the odd data."""

import os
from pathlib import Path

import pytest

from multiset import compare
from tidemark.plans import batch_jobs, ingest_jobs, line_jobs, read_jobs

SQL_DIR = Path(__file__).resolve().parent.parent / "tidemark" / "plans" / "sql"
MODULES = (ingest_jobs, line_jobs, read_jobs, batch_jobs)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    n_spark, n_sql, diff = compare(job(name)(spark, data_dir), data_dir, sql)
    assert n_spark == n_sql
    assert diff == []
