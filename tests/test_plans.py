"""Plan shape: no cartesian products, nested-loop joins or row-at-a-time Python UDFs in any job."""

from __future__ import annotations

import importlib

import pytest

from test_oracles import CASES

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod_name,name,const", CASES, ids=[c[1] for c in CASES])
def test_no_cross_join_or_row_udf(spark, sf001, mod_name, name, const):
    mod = importlib.import_module(f"tessera.plans.{mod_name}")
    plan = _plan(getattr(mod, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_scans_prune_columns_and_push_filters(spark, sf001):
    from tessera.plans import movies, weather

    plan = _plan(weather.min_temperatures(spark, sf001))
    assert "PushedFilters: [IsNotNull(measure), EqualTo(measure,TMIN)" in plan
    assert "ReadSchema: struct<station:string,measure:string,value:int,qflag:string>" in plan
    plan = _plan(movies.lookup_movies(spark, sf001))
    assert "PushedFilters: [In(item_id, [1,2,3])]" in plan
