"""Capture the physical plans of an operator's intermediate tables and results."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written or collected inside the block."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    write = property(with_plan_capture(DataFrame.write.fget))
    collect = with_plan_capture(DataFrame.collect)
    with patch.multiple(DataFrame, write=write, collect=collect):
        yield plans
