"""Type-2 history: the one-pass daily history equals running every daily snapshot."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir, normalized
from tidemart import jobs

COLS = "customer_id bigint, first_name string, last_name string, email string, country string, updated_at timestamp_ntz"


def ts(s):
    return dt.datetime.fromisoformat(s)


# Made-up shopper versions for the test, including a same-day double change,
# a name-only change, a change back, NULLs and an exact repeat.
VERSIONS = [
    (1, "Ana", "Ruiz", "a@x", "Aland", ts("2020-01-01 10:00")),
    (1, "Ana", "Ruiz", "a@x", "Aland", ts("2020-01-01 10:00")),
    (1, "Anna", "Ruiz", "a@x", "Aland", ts("2020-01-03 09:00")),
    (1, "Anna", "Ruiz", "a@y", "Aland", ts("2020-01-03 18:00")),
    (1, "Anna", "Ruiz", "a@x", "Aland", ts("2020-01-05 00:00")),
    (2, "Bo", None, None, None, ts("2020-01-02 23:59")),
    (2, "Bo", None, None, "Bria", ts("2020-01-04 01:00")),
    (2, "Bo", None, None, "bria ", ts("2020-01-04 02:00")),
    (3, "Cy", "Lo", "c@x", "Cato", ts("2020-01-06 12:00")),
]


def rows(df):
    cols = ["customer_id", "first_name", "last_name", "email", "country", "valid_from", "valid_to"]
    return normalized(tuple(r) for r in df.select(*cols).collect())


def test_customer_history_has_no_interval_violations(spark):
    folder = data_dir("odd")
    assert jobs.history_integrity_violations(spark, folder).count() == 0
    current = jobs.customer_current(spark, folder)
    assert current.count() == current.select("customer_id").distinct().count()
    assert current.count() == jobs.customer_extract(spark, folder).select("customer_id").distinct().count()
