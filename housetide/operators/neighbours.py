"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

The space is partitioned at quantiles into cells of bounded size. A search within each cell gives
every point an upper bound on the distance to its neighbours. Other cells are then searched only if
they fall within that radius. The splits are also DataFrames, so no step requires all points to fit
in memory.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode_outer, expr, lit, when

from housetide.operators.joins import null_safe_join
from housetide.operators.ranking import top_n_per_group
from housetide.session import runs_in_tasks
from housetide.sources.scratch import materialize

CELL_SIZE = 2048

_FAN_OUT = 4
_QUERY_BATCH_SIZE = 512
_NEIGHBOUR_SCHEMA = "id bigint, neighbour_id bigint, distance double"


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours by Euclidean distance.

    ``points`` has a unique bigint ``id`` and a ``point`` array of finite doubles. Ties go to the
    lower id. Returns ``id``, ``neighbour_id``, ``distance`` and ``rank_no``.
    """
    if cell_size <= count:
        raise ValueError("a cell must have room for a point and its neighbours")
    points = materialize(points.select("id", "point"))
    # Among duplicate points, only the lowest ids can be selected as neighbours. Exclude the rest
    # from the search, since no split could separate them.
    searchable = materialize(top_n_per_group(points, ["point"], ["id"], count + 1))
    exact_matches = searchable.filter(f"rank_no <= {count}").selectExpr(
        "point", "id AS neighbour_id"
    )
    candidates = (
        null_safe_join(
            points.join(searchable, "id", "left_anti"), exact_matches, ["point"]
        )
        .selectExpr("id", "neighbour_id", "0D AS distance")
        .unionByName(_search_cells(searchable, dimensions, count, cell_size))
    )
    return top_n_per_group(candidates, ["id"], ["distance", "neighbour_id"], count)


def _search_cells(
    points: DataFrame, dimensions: int, count: int, cell_size: int
) -> DataFrame:
    cell_points = _assign_root_cell(points)
    splits_by_level = []
    while not (
        splits := materialize(_compute_cell_splits(cell_points, dimensions, cell_size))
    ).isEmpty():
        splits_by_level.append(splits)
        cell_points = cell_points.join(splits, "cell", "left").selectExpr(
            "id",
            "point",
            f"concat_ws('', cell, {_child_index_sql('point[axis]')}) AS cell",
            "nvl(diameter, radius) AS radius",
        )

    same_cell_matches = materialize(
        _search_within_cells(_as_index_points(cell_points, asking=True), count)
    )
    kth_distances = same_cell_matches.groupBy("id").agg(
        when(F.count("*") == count, F.max("distance")).alias("far")
    )
    # Pad the radius so that floating-point error cannot exclude a neighbour on the boundary.
    queries = cell_points.join(kth_distances, "id", "left").selectExpr(
        "id",
        "point",
        "cell AS home",
        "'' AS cell",
        "nvl(far, radius) * (1 + 1e-9) AS radius",
    )
    child_range_sql = f"sequence({_child_index_sql('point[axis] - radius')}, {_child_index_sql('point[axis] + radius')})"
    for splits in splits_by_level:
        queries = (
            queries.join(splits, "cell", "left")
            .withColumn("child", explode_outer(expr(child_range_sql)))
            .selectExpr(
                "id", "point", "home", "concat_ws('', cell, child) AS cell", "radius"
            )
        )
    cross_cell_queries = queries.filter("cell != home").selectExpr(
        "cell", "id", "point", "false AS resident", "true AS asking"
    )
    cross_cell_matches = _search_within_cells(
        _as_index_points(cell_points, asking=False).unionByName(cross_cell_queries),
        count,
    )
    return same_cell_matches.unionByName(cross_cell_matches)


def _assign_root_cell(points: DataFrame) -> DataFrame:
    return points.select(
        "id", "point", lit("").alias("cell"), lit(math.inf).alias("radius")
    )


def _as_index_points(cell_points: DataFrame, asking: bool) -> DataFrame:
    return cell_points.selectExpr(
        "cell", "id", "point", "true AS resident", f"{asking} AS asking"
    )


def _compute_cell_splits(
    cell_points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Return each oversized cell's widest ``axis``, split values (``cuts``) and ``diameter``.

    Split values are strictly below the axis maximum, so every split separates some points.
    """
    percentiles = ", ".join(f"{step / _FAN_OUT}D" for step in range(1, _FAN_OUT))
    axis_stats = ", ".join(f"""struct(
            max(point[{axis}]) - min(point[{axis}]) AS width,
            {axis} AS axis,
            min(point[{axis}]) AS lowest,
            max(point[{axis}]) AS highest,
            percentile_approx(point[{axis}], array({percentiles}), 100) AS quantiles
        )""" for axis in range(dimensions))
    return (
        cell_points.groupBy("cell")
        .agg(F.count("*").alias("size"), expr(f"array({axis_stats}) AS axes"))
        .filter(col("size") > cell_size)
        .withColumn("widest", array_max("axes"))
        .selectExpr(
            "cell", "widest.*", f"widest.width * sqrt({dimensions}) AS diameter"
        )
        .selectExpr(
            "*",
            "array_remove(array_distinct(quantiles), highest) AS inner_cuts",
            "IF(lowest + width / 2 < highest, lowest + width / 2, lowest) AS middle",
        )
        .withColumn("cuts", expr("IF(size(inner_cuts) > 0, inner_cuts, array(middle))"))
        .select("cell", "axis", "cuts", "diameter")
    )


def _child_index_sql(value: str) -> str:
    """Return SQL for the index of the child cell containing ``value``; null for unsplit cells."""
    return f"array_size(filter(cuts, cut -> cut < {value}))"


def _search_within_cells(df: DataFrame, count: int) -> DataFrame:
    def search_cell(cell: pa.Table) -> pa.Table:
        return _find_nearest_in_cell(cell, count)

    return df.groupBy("cell").applyInArrow(search_cell, _NEIGHBOUR_SCHEMA)


@runs_in_tasks
def _find_nearest_in_cell(cell: pa.Table, count: int) -> pa.Table:
    """Find the cell's ``count`` nearest index points to each query point, excluding itself."""
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    points = cell["point"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    candidate_idx = np.flatnonzero(cell["resident"].to_numpy())
    query_idx = np.flatnonzero(cell["asking"].to_numpy())

    matches = []
    for batch in np.array_split(query_idx, len(query_idx) // _QUERY_BATCH_SIZE + 1):
        sq_distances = sum(
            (axis[batch, None] - axis[candidate_idx]) ** 2 for axis in points.T
        )
        distances = np.where(
            batch[:, None] == candidate_idx, np.inf, np.sqrt(sq_distances)
        )
        for _ in range(min(count, len(candidate_idx))):
            nearest = (np.arange(len(batch)), distances.argmin(axis=1))
            matches.append(
                (ids[batch], ids[candidate_idx[nearest[1]]], distances[nearest])
            )
            distances[nearest] = np.inf
    empty_result = (ids[:0], ids[:0], np.empty(0))
    query_ids, neighbour_ids, distance = map(
        np.concatenate, zip(empty_result, *matches)
    )
    table = pa.table(
        {"id": query_ids, "neighbour_id": neighbour_ids, "distance": distance}
    )
    return table.filter(np.isfinite(distance))
