"""Every job with oracle SQL beside it must return exactly the rows DuckDB computes."""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import assert_same_rows, duck

PLAN_MODULES = ["movies", "people", "weather", "purchases", "posts", "weblog", "heroes", "set_a", "set_b", "matching",
                "emotion_ml"]
# Jobs whose SQL constant is not simply NAME_SQL.
SQL_NAMES = {"teen_people_sql": "TEEN_PEOPLE_SQL"}
# Jobs too slow for DuckDB's brute-force recursion on the dirty copy.
SLOW_ON_ODD = {"hero_strong_components", "hero_connected_components"}


def _cases():
    cases = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"tessera.plans.{mod_name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
                continue
            const = SQL_NAMES.get(name, name.upper() + "_SQL")
            if hasattr(mod, const):
                cases.append((mod_name, name, const))
    return cases


CASES = _cases()


@pytest.mark.parametrize("mod_name,name,const", CASES, ids=[c[1] for c in CASES])
def test_matches_oracle(spark, sf001, duck001, mod_name, name, const):
    mod = importlib.import_module(f"tessera.plans.{mod_name}")
    assert_same_rows(getattr(mod, name)(spark, sf001), duck001, getattr(mod, const))


ODD_CASES = [c for c in CASES if c[1] not in SLOW_ON_ODD]


@pytest.mark.parametrize("mod_name,name,const", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_matches_oracle_on_dirty_copy(spark, data_root, mod_name, name, const):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    mod = importlib.import_module(f"tessera.plans.{mod_name}")
    assert_same_rows(getattr(mod, name)(spark, odd), duck(odd), getattr(mod, const))
