"""Every query with reference SQL gives the same rows as DuckDB, on the smallest tables
and on the odd copy (nulls, repeated rows and repeated keys)."""

import pytest

from tests.compare import assert_same, duck
from tests.registry import WITH_SQL


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.001": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_sql(spark, cons, name, data):
    root, con = cons[data]
    run, sql = WITH_SQL[name]
    assert_same(run(spark, root), con, sql)
