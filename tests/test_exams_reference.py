"""On the sf0.01 extracts and on the odd tables (nulls, repeated rows and keys), every exam job equals its reference SQL."""

import os

import pytest

from martlake.plans import reference_sql as refs
from martlake.plans.exams import jobs
from tests.rowcheck import assert_same_rows

PACKAGE = "martlake.plans.exams"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", refs.available(PACKAGE))
def test_job_matches_reference_sql(spark, name, tables):
    source = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, refs.reference_sql(PACKAGE, name))
