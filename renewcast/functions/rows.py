"""Struct sort keys for selecting one row per group with ``min`` or ``max``.

Unlike a ranking window, these aggregates support map-side partial aggregation, so a hot key
shuffles only one row per task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_keys(*column_names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in order, ascending with nulls last."""
    fields = []
    for name in column_names:
        fields += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    return fields
