"""The reconciliation queries against their reference SQL, on the sf0.01 and odd tables."""

import os

import pytest

from crosstally.plans import causes
from crosstally.plans import queries as q
from crosstally.plans.sql import REFERENCE_QUERIES, reference_sql
from tests.frames import diff, duck_connection, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference(spark, folder, name):
    expected = duck_rows(duck_connection(folder), reference_sql(name))
    query = getattr(q, name, None) or getattr(causes, name)
    actual = spark_rows(query(spark, folder), expected[1])
    assert diff(actual, expected) == ""
