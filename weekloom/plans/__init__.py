"""Named queries over a directory of input tables.

Each query is a function of (spark, data_dir) that composes the operators and jobs with their default
settings. Queries that write data use scratch storage and return the data they wrote.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekloom.plans import (
    forecasting,
    loading,
    modelling,
    quality,
    result_table,
    seasonal,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            loading,
            quality,
            series,
            seasonal,
            forecasting,
            modelling,
            result_table,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
