"""Each job with DuckDB SQL beside it returns exactly what that SQL returns."""

from __future__ import annotations

import importlib

import pytest

from cardlens.plans.result_sql import result_sql
from tests.compare import assert_same

_MODULES = ["exploration", "vocabulary", "features", "evaluation", "drops", "pricing", "cardlens.streaming.jobs"]


def _job(name: str):
    for m in _MODULES:
        mod = importlib.import_module(m if "." in m else f"cardlens.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(result_sql()))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, which):
    from tests.conftest import tables

    folder = tables(which)
    assert_same(_job(name)(spark, folder), folder, result_sql()[name])
