"""Each query against its reference SQL in DuckDB, on the smallest scale."""

import pytest

from compare import diff
from cpelens.plans import queries as Q
from cpelens.plans.queries_sql import BY_QUERY


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, sf_small, name):
    assert diff(getattr(Q, name)(spark, sf_small), sf_small, BY_QUERY[name]) is None
