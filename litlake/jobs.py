"""Catalogue of runnable jobs by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from litlake.plans import curation, followup, gold, ingest, layers, quality, serving, yearly
from litlake.streaming import documents, live_gold, quarantine, silver, upsert

Job = Callable[[SparkSession, str], DataFrame]

MODULES = [gold, yearly, serving, quality, curation, ingest, layers, followup, documents, silver, quarantine, upsert, live_gold]


def catalogue() -> dict[str, Job]:
    """Every public job function of the plan and streaming modules, by name.

    A job is a module-level function whose first two parameters are
    ``spark`` and ``root`` and whose other parameters are optional.
    """
    import inspect

    found: dict[str, Job] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "root"] and rest_optional:
                found[name] = fn
    return found
