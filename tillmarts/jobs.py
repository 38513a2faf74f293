"""Registry of jobs by name. A job is a function that takes ``(spark, source, ...)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillmarts.audits import inputs, lookups, outputs, rules, slips
from tillmarts.incremental import history
from tillmarts.models import (
    assortment,
    cannibalization,
    demand,
    fixtures,
    labels,
    lapse,
    segments,
)
from tillmarts.plans import publish, steps
from tillmarts.reports import (
    growth,
    identity,
    locations,
    prices,
    products,
    promotions,
    stores,
    trends,
)
from tillmarts.sketches import estimates
from tillmarts.streaming import deliveries, sales

MODULES = [
    *(publish, steps),
    history,
    *(inputs, slips, lookups, outputs, rules),
    *(growth, trends, products, prices, identity, promotions, stores, locations),
    *(sales, deliveries),
    estimates,
    *(demand, segments, assortment, lapse, labels, fixtures, cannibalization),
]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


JOBS = {name: job for module in MODULES for name, job in _discover_jobs(module).items()}
