"""Helpers for tables that pass through an operator: column names, stored steps, numbering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.sources.tables import new_run_dir, write_and_read


def positional(df: DataFrame) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """Rename columns by position, so that an operator's own columns cannot clash with them.

    Returns the renamed table, the new name of each old one, and the columns
    that bring the old names back.
    """
    new = [f"_{i}" for i in range(len(df.columns))]
    return df.toDF(*new), dict(zip(df.columns, new)), [F.col(n).alias(c) for n, c in zip(new, df.columns)]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the cluster's shared folder and read it back from there."""
    return write_and_read(df, new_run_dir(df.sparkSession, name))


def numbered(df: DataFrame, keys: list[str], order: list[str], out: str, parts: int = 64) -> DataFrame:
    """Number the rows of each key from 0 without gaps, without bringing a key's rows together.

    Each key is split into ``parts`` by a hash of the columns in ``order``,
    which must identify a row; parts are numbered on their own and start where
    the parts before them end.  ``df`` is read twice: pass a stored table.
    """
    part = f"{out}_part"
    split = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(*keys, part)
        .agg(F.count(F.lit(1)).alias(f"{out}_n"))
        .withColumn(f"{out}_start", F.coalesce(F.sum(f"{out}_n").over(before), F.lit(0)))
        .drop(f"{out}_n")
    )
    within = F.row_number().over(Window.partitionBy(*keys, part).orderBy(*order))
    return (
        split.join(starts, [*keys, part])
        .withColumn(out, (F.col(f"{out}_start") + within - 1).cast("long"))
        .drop(part, f"{out}_start")
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key from batches sorted by their keys; keys hold no nulls."""
    open_parts: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if open_parts and any(open_parts[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(open_parts)
            open_parts = []
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*open_parts, batch.slice(start, cut - start)])
            open_parts, start = [], cut
        open_parts.append(batch.slice(start))
    if open_parts:
        yield pa.Table.from_batches(open_parts)
