"""Top-N per group.

``top_n`` ranks with ``row_number`` and keeps ranks 1..n; Spark plans it as a
partial ``WindowGroupLimit`` before the shuffle and a final one after, so
each group ships at most n rows per map task whatever its size.
``top_n_with_ties`` keeps every row tied at the cut (competition rank).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def _check_n(n: int) -> None:
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")


def top_n(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "item_rank",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order``; ties get distinct ranks."""
    _check_n(n)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= n
    )


def top_n_with_ties(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "item_rank",
) -> DataFrame:
    """Rows whose competition rank (1 + rows strictly ahead) is at most n."""
    _check_n(n)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= n)


def ordered_list(df: DataFrame, group_cols: list[str], value_cols: list[str], order: dict[str, str], list_col: str) -> DataFrame:
    """Per group, the array of ``struct(value_cols)``.

    ``order`` gives the columns to sort by, each "ascending" or "descending".
    A group's rows are sorted as Arrow columns, many times faster than an array of structs.
    """
    sort_keys = list(order.items())

    def to_list(group: pa.Table) -> pa.Table:
        ranked = group.sort_by(sort_keys, null_placement="at_start").select(value_cols).combine_chunks()
        items = pa.StructArray.from_arrays([c.chunk(0) for c in ranked.columns], names=value_cols)
        row = group.select(group_cols).slice(0, 1)
        return row.append_column(list_col, pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items))

    def fields(names: list[str]) -> list[StructField]:
        return [StructField(c, df.schema[c].dataType) for c in names]

    schema = StructType([*fields(group_cols), StructField(list_col, ArrayType(StructType(fields(value_cols))))])
    return df.select(*dict.fromkeys([*group_cols, *value_cols, *order])).groupBy(*group_cols).applyInArrow(to_list, schema)
