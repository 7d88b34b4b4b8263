"""Every job that has reference SQL returns the same rows as that SQL, on the sample tables and on
the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck_tables
from tests.conftest import data_dir
from usagemart import jobs
from usagemart.plans.reference_sql import all_reference_sql

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    got = df.collect()
    con = duck_tables(root)
    want = con.execute(REFERENCE[name]).fetchall()
    assert len(df.columns) == len(con.execute(REFERENCE[name]).description)
    problem = diff(got, want)
    assert not problem, f"{name}:\n{problem}"
