"""Array expressions that scale near-linearly on very long documents."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value, dtype: str) -> Column:
    """Create a single literal of type ``dtype`` from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )
