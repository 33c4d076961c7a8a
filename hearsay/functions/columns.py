"""Helpers for building column lists and aggregates."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `groupBy`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def sql(**expressions: str) -> list[Column]:
    """Alias each SQL expression to its keyword name, like `alias_columns`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator to prevent inlining, for use in `withColumn`.

    To push down a filter or trace a join key, Spark inlines a projected expression at every
    reference, which grows exponentially over a chain of projections. A generator acts as a barrier.
    """
    return explode(array(value))


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize the expression returned by `build`. Calls with `Column` arguments bypass the cache.

    Each expression node costs several JVM calls. For large expressions this adds up to tenths
    of a second, which a streaming query would otherwise incur in every micro-batch.
    """

    @lru_cache(maxsize=256)
    def cached_build(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        if any(isinstance(argument, Column) for argument in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
