"""Apply a sequential NumPy function to many short series in parallel with `applyInPandas`."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def apply_per_series(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    func: Callable[..., pd.DataFrame],
    result_ddl: str,
    **kwargs: object,
) -> DataFrame:
    """Call `func(pdf, **kwargs)` on each series, sorted by `order`, and add `keys` to the result.

    Use this for recurrences that window functions cannot express. Each series is loaded fully
    into memory, so it must be pre-aggregated to a length that does not grow with the number of
    users. `result_ddl` is the DDL schema of the function's result. The function's module is
    pickled by value, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    result_schema = StructType.fromDDL(result_ddl)

    def apply_to_group(key, pdf):
        sorted_pdf = pdf.sort_values(order, ignore_index=True)
        return func(sorted_pdf, **kwargs)[result_schema.names].assign(
            **dict(zip(keys, key))
        )

    output_schema = StructType([*series.select(*keys).schema, *result_schema])
    return series.groupBy(*keys).applyInPandas(apply_to_group, output_schema)
