"""Exact top-k search by inner product with a table of pivot distances.

Distances to a few pivots bound the distance between a query and a row from
below, and with the lengths of both that bounds their inner product from above.
A query looks at rows in the order of their bounds and stops when no bound
reaches its k-th best score, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.shared import written

#: Pivots, rows per block, and rows that a query looks at between two checks of its bound.
PIVOTS, BLOCK_ROWS, STEP = 24, 4096, 128


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _blocks(pivots: np.ndarray):
    """One row per block: its ids, components and pivot distances as bytes."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        rows = table["v"].combine_chunks()
        values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(rows), -1)
        known = pivots[:, : values.shape[1]].astype(np.float64)
        squares = (values.astype(np.float64) ** 2).sum(1)
        apart = squares[:, None] + (known**2).sum(1) - 2 * values.astype(np.float64) @ known.T
        distances = np.sqrt(np.maximum(apart, 0))
        return pa.table(
            {
                "dims": pa.array([values.shape[1]], pa.int32()),
                "ids": pa.array([table["vec_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "rows": pa.array([values.tobytes()], pa.binary()),
                "distances": pa.array([distances.tobytes()], pa.binary()),
            }
        )

    return run


def _best(k: int, ids: np.ndarray, rows: np.ndarray, bounds: np.ndarray, query: np.ndarray, own: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) of one block for one query."""
    order = np.argsort(-bounds, kind="stable")
    scores, seen = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(order), STEP):
        if len(scores) == k and bounds[order[start]] < scores[-1]:
            break
        part = order[start : start + STEP]
        part = part[ids[part] != own]
        scores, seen = np.r_[scores, rows[part] @ query], np.r_[seen, ids[part]]
        top = np.lexsort((seen, -scores))[:k]
        scores, seen = scores[top], seen[top]
    return list(zip(scores.tolist(), seen.tolist(), strict=True))


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                found = []
                parts = {}
                for side in ("q", "c"):
                    ids = np.frombuffer(b[f"{side}_ids"], np.int64)
                    rows = np.frombuffer(b[f"{side}_rows"], np.int64).reshape(len(ids), -1)
                    far = np.frombuffer(b[f"{side}_distances"]).reshape(len(ids), -1)
                    parts[side] = ids, rows, far, (rows.astype(np.float64) ** 2).sum(1)
                (q_ids, q_rows, q_far, q_squares), (ids, rows, far, squares) = parts["q"], parts["c"]
                for own, query, distances, square in zip(q_ids, q_rows, q_far, q_squares, strict=True):
                    lowest = np.zeros(len(ids))
                    for p in range(far.shape[1]):
                        np.maximum(lowest, np.abs(far[:, p] - distances[p]), out=lowest)
                    # Rounding errors of the distances must not hide a row.
                    bounds = (square + squares - lowest**2) / 2 + 1e-6 * (square + squares) + 1
                    found += [(int(own), i, s) for s, i in _best(k, ids, rows, bounds, query, own)]
                columns = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, exactly.

    ``vectors(vec_id, v)`` holds integer components (array of bigint).  Every row but
    the query itself is a candidate.  Returns ``query_id, rank, vec_id, score``, ranks from 1, equal
    scores by smaller vec_id.  Rows without id or with an unusable vector take no
    part, and only vectors of the same length are compared.  Of rows that repeat a
    vec_id, the one with the lowest vector counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "v", is_query.alias("asks"), F.size("v").alias("dims"))
    rows = rows.where("vec_id is not null and dims > 0").groupBy("vec_id").agg(F.min(F.struct("v", "asks", "dims")).alias("r"))
    rows = written(rows.select("vec_id", "r.*"))
    widest, total = rows.agg(F.max("dims"), F.count("*")).first()
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("v").collect()
    pivots = np.zeros((len(chosen), widest or 1), np.int64)
    for pivot, row in zip(pivots, chosen, strict=True):
        pivot[: len(row["v"])] = row["v"]
    schema = "dims int, ids binary, rows binary, distances binary"
    parts = total // BLOCK_ROWS + 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    blocks = rows.select("vec_id", "v", "dims", part)
    candidates = written(blocks.groupBy("dims", "part").applyInArrow(_blocks(pivots), schema))
    asking = rows.where("asks").select("vec_id", "v", "dims", F.pmod(F.xxhash64("vec_id"), F.lit(parts // 8 + 1)).alias("part"))
    queries = asking.groupBy("dims", "part").applyInArrow(_blocks(pivots), schema)
    pairs = queries.toDF("dims", "q_ids", "q_rows", "q_distances").join(
        candidates.toDF("dims", "c_ids", "c_rows", "c_distances"), "dims"
    )
    # Pairs of blocks are spread over all tasks.
    spread = pairs.drop("dims").repartition(F.xxhash64("q_ids", "c_ids"))
    found = spread.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
