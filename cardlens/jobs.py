"""Every catalog job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans import comparison, drops, evaluation, exploration, features, model, open_fields, pricing, vocabulary
from cardlens.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (exploration, vocabulary, features, evaluation, model, comparison, pricing, drops, open_fields, streams)


def _is_job(name: str, fn) -> bool:
    import inspect

    if name.startswith("_") or not inspect.isfunction(fn):
        return False
    sig = inspect.signature(fn)
    return (list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame)
            and fn.__module__.startswith("cardlens."))


def all_jobs() -> dict[str, Job]:
    """Name to job for every public `(spark, folder) -> DataFrame` function of the job modules."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_job(name, fn) and fn.__module__ == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))
