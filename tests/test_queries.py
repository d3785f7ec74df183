"""Each job over the sf0.01 tables equals its reference SQL run in DuckDB."""

import importlib

import pytest

from tests.conftest import check_against_sql

MODULES = ["whalewatch.queries.entities", "whalewatch.queries.evaluation", "whalewatch.queries.models",
           "whalewatch.queries.backtest", "whalewatch.queries.graphs", "whalewatch.queries.customers"]


def pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and name.lower()[:-4] in dir(mod) and callable(getattr(mod, name.lower()[:-4])):
                out.append((m, name.lower()[:-4]))
    return sorted(out)


@pytest.mark.parametrize("module,name", pairs())
def test_job_matches_reference_sql(spark, sf01, module, name):
    mod = importlib.import_module(module)
    check_against_sql(spark, getattr(mod, name)(spark, sf01), sf01, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", pairs())
def test_job_on_odd_rows(spark, odd, module, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    mod = importlib.import_module(module)
    check_against_sql(spark, getattr(mod, name)(spark, odd), odd, getattr(mod, name.upper() + "_SQL"))
