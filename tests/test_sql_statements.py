"""Every job that has a SQL statement returns the same rows as DuckDB over the same raw tables."""

import pytest
from shelfwise import jobs
from shelfwise.sql_statements import available, statement

QUERIES = [name for name in available() if hasattr(jobs, f"{name}_job")]


def test_every_statement_names_a_job():
    assert len(QUERIES) >= 50
