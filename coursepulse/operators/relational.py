"""Relational building blocks shared by the analyses.

Each is a thin composition of DataFrame operations chosen for how it
behaves at scale: top-k that limits before the shuffle, unpivots that stay
row-local.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order_cols``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task ships at most k rows per group even when one
    group holds most of the data.  Make the order total for stable output.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    value_type: str = "string",
) -> DataFrame:
    """Wide to long: one row per (row, column) with the column name and its value cast to one type."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col)) for c in columns]
    return df.select(*ids, F.inline(F.array(*pairs)))
