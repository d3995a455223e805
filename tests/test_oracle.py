"""Every query with reference SQL returns exactly what the SQL returns, on clean-ish and odd data."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tidemart import jobs
from tidemart.plans import sql

CASES = sql.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir(folder))
    rel = con.execute(sql.load(name))
    cols = [d[0] for d in rel.description]
    exp = rel.fetchall()
    assert cols == df.columns
    assert_same_rows(got, exp)
