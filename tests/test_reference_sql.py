"""Each query that has reference SQL beside it returns the same rows as DuckDB running
that SQL, on the sf0.01 tables and on the small table copy with odd rows."""

import importlib
import pkgutil

import pytest

import syncscope.operators
from syncscope.reference_sql import all_reference_sql
from tests.compare import assert_same
from tests.conftest import duck

REFERENCE = all_reference_sql()


def job_function(name):
    for mod in pkgutil.iter_modules(syncscope.operators.__path__):
        module = importlib.import_module(f"syncscope.operators.{mod.name}")
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference(spark, sf001, odd_dir, name, which):
    source = sf001 if which == "sf0.01" else odd_dir
    got = job_function(name)(spark, source)
    con = duck(source)
    expected = con.execute(REFERENCE[name]).fetchall()
    assert_same(got.collect(), expected)
