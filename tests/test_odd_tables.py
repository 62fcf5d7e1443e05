"""Every query with SQL on the small copy of the tables that carries extra
nulls, repeated rows and repeated keys."""

import os

import pytest

from marketlens import jobs, streaming_jobs
from marketlens.plans import sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

SKIP = set()


def _runner(name):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("name", [n for n in sql.available() if n not in SKIP])
def test_query_on_odd_tables(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(_runner(name)(spark, odd), sql.statement(name), odd)
