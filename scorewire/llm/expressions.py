"""Building blocks for Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, where ``value`` is computed once however often ``body`` uses it.

    Spark computes an expression anew for every element of an array function that refers to it, also
    if it was a column of its own before; the argument of an array function is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
