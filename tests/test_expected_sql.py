"""Each query that has a SQL statement returns exactly what the statement returns."""

import pytest

from staylens.plans import baseline, interval
from staylens.plans.expected_sql import expected_sql, expected_sql_names
from tests.compare import assert_same
from tests.conftest import data_dir

QUERIES = {**{n: getattr(baseline, n) for n in dir(baseline) if not n.startswith("_")},
           **{n: getattr(interval, n) for n in dir(interval) if not n.startswith("_")}}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(QUERIES[name](spark, folder), expected_sql(name), folder)
