"""Every analytic job equals its SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from caskflow import jobs
from caskflow.operators import audits_sql, cleaning_sql, continuity_sql, insights_sql, items_sql, questions_sql, summaries_sql
from tests.compare import diff, duck_connection

# Parts of statements can share their name with a helper that the jobs import; these are no pairs.
PAIRS = sorted(
    (name[:-4].lower(), getattr(mod, name))
    for mod in (cleaning_sql, summaries_sql, questions_sql, insights_sql, items_sql, audits_sql, continuity_sql)
    for name in dir(mod)
    if name.endswith("_SQL") and getattr(getattr(jobs, name[:-4].lower(), None), "__module__", None) == jobs.__name__
)


def test_every_analytic_job_has_sql_statement():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql_statement(spark, sf001, name, sql):
    got = getattr(jobs, name)(spark, sf001).collect()
    want = duck_connection(sf001).execute(sql).fetchall()
    assert diff(got, want) == ""


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql_statement_on_odd_rows(spark, odd, name, sql):
    got = getattr(jobs, name)(spark, odd).collect()
    want = duck_connection(odd).execute(sql).fetchall()
    assert diff(got, want) == ""
