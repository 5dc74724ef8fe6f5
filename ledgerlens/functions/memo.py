"""Reuse of column expressions within one Spark application.

Column expressions are unresolved trees that any DataFrame can use. Building a
large one costs many calls into the JVM, so pure builders (no DataFrame
arguments) are cached per Spark application and reused by every job of it.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_application(fn):
    """Cache ``fn``'s result per (application id, arguments); arguments must be hashable."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **named):
        sc = SparkContext._active_spark_context
        key = (sc.applicationId if sc is not None else None, args, tuple(sorted(named.items())))
        if key not in cache:
            cache[key] = fn(*args, **named)
        return cache[key]

    return wrapper
