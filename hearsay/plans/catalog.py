"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearsay.plans import (
    archives,
    archiving,
    bucket,
    estimates,
    feed,
    health,
    network,
    replays,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        archiving,
        feed,
        archives,
        bucket,
        health,
        network,
        estimates,
        replays,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
