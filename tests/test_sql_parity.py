"""Every job with a reference SQL statement returns exactly that statement's rows.

Run on the smallest scale and on the small copy whose rows carry nulls, repeats and
repeated keys.
"""

import pytest

from retail_ledger.plans import reference_sql, reference_sql_names
from retail_ledger.plans.jobs import JOBS
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    assert_same_rows(JOBS[name](spark, root), root, reference_sql(name))


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)
