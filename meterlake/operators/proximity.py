"""Cluster records whose start and end times are both within a tolerance of each other, following links transitively.

A record is a point (x, y) of start and end in microseconds. Enumerating all linked pairs would be quadratic wherever
records are dense. Instead, points are bucketed into a grid whose cells are as wide as the tolerance, so the points in
one cell are all linked, and can otherwise only be linked to points in the eight adjacent cells.

1. Each cell is aggregated to one row before the shuffle, regardless of how many records it contains.
2. Cells are sorted within tiles of bounded size. Single-record cells with no neighbours are dropped, and consecutive
   linked cells form one group. On typical data this leaves very little work for the later steps.
3. For adjacent cells in different groups, their extreme points usually confirm or rule out a link. This can be
   inconclusive for diagonal neighbours, and only then are the points of those cells read again.
4. Groups that are connected by links are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from meterlake.functions.numbers import floor_div
from meterlake.operators.components import connected_components
from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import materialize, materialize_with_metric

# Two offsets within a cell are packed into one 64-bit integer, which limits the width of a cell.
MAX_TOLERANCE_SECONDS = 3_000

# Tile side length in cells. No task has to sort more than its square, about a million cells, for one key.
_TILE_CELLS = 1_024

# Cells are numbered in column-major order within a tile, padded so that the ends of two columns are not adjacent.
_COLUMN_STRIDE = _TILE_CELLS + 1

# Four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Columns that identify a cell. ``key`` is a struct, so its fields compare null-safely.
_CELL_JOIN_KEYS = ["cell_x", "cell_y", "key"]


def cluster_by_proximity(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tolerance_seconds: float,
) -> DataFrame:
    """Return one row per cluster of at least two records with equal ``keys``, compared null-safely.

    The row has the ``start_col`` and ``end_col`` of the cluster's earliest record, ``last_start`` and ``record_count``.
    """
    width = round(tolerance_seconds * MICROS_PER_SECOND)
    if width < 1 or tolerance_seconds > MAX_TOLERANCE_SECONDS:
        raise ValueError(
            f"the tolerance must lie between a microsecond and {MAX_TOLERANCE_SECONDS} seconds"
        )
    points = (
        df.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull())
        .select(
            *keys, epoch_micros(start_col).alias("x"), epoch_micros(end_col).alias("y")
        )
        .withColumns({"cell_x": floor_div("x", width), "cell_y": floor_div("y", width)})
    )
    cells = _drop_isolated_cells(_aggregate_cells(points, keys, width), keys)
    cells = materialize(_group_within_tiles(_with_extremes(cells, width), keys, width))

    pair_counts = F.expr("array(count_if(proven), count_if(NOT proven))")
    pairs, (proven_count, unresolved_count) = materialize_with_metric(
        _find_cross_group_pairs(cells, width), pair_counts
    )
    links = pairs.where("proven").select("a", "b")
    if unresolved_count:
        keyed_points = points.select(
            "cell_x", "cell_y", F.struct(*keys).alias("key"), "x", "y"
        )
        links = links.union(
            _find_diagonal_links(pairs.where("NOT proven"), keyed_points, width)
        )
    if proven_count or unresolved_count:
        cells = _merge_linked_groups(cells, links)

    return (
        cells.groupBy("group", "key")
        .agg(
            F.min(F.struct("extremes.first_x", "extremes.first_y")).alias("earliest"),
            F.max("extremes.last_x").alias("last_x"),
            F.sum("records").alias("record_count"),
        )
        .where(F.col("record_count") > 1)
        .select(
            "key.*",
            from_epoch_micros(F.col("earliest.first_x")).alias(start_col),
            from_epoch_micros(F.col("earliest.first_y")).alias(end_col),
            from_epoch_micros(F.col("last_x")).alias("last_start"),
            "record_count",
        )
    )


def _aggregate_cells(points: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Compute each cell's ``records`` count, its ``first`` and ``last`` point as packed offsets, and its y range."""
    packed_offsets = F.expr(f"pmod(x, {width}) * {width} + pmod(y, {width})")
    return (
        points.groupBy("cell_x", "cell_y", *keys)
        .agg(
            F.count("*").alias("records"),
            F.min(packed_offsets).alias("first"),
            F.max(packed_offsets).alias("last"),
            F.min("y").alias("low_y"),
            F.max("y").alias("high_y"),
        )
        .withColumns(
            {
                "tile_x": floor_div("cell_x", _TILE_CELLS),
                "tile_y": floor_div("cell_y", _TILE_CELLS),
                "number": F.expr(
                    f"pmod(cell_x, {_TILE_CELLS}) * {_COLUMN_STRIDE} + pmod(cell_y, {_TILE_CELLS})"
                ),
            }
        )
    )


def _tile_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("tile_x", "tile_y", *keys).orderBy("number")


def _drop_isolated_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop single-record cells with no neighbours. Border cells are kept, as they may have one in another tile."""
    tile_window = _tile_window(keys)
    cell_number = F.col("number")
    on_border = " OR ".join(
        f"pmod({axis} + 1, {_TILE_CELLS}) < 2" for axis in ("cell_x", "cell_y")
    )
    keep_condition = f"records > 1 OR {on_border} OR has_company"

    # A cheap lag/lead prefilter removes most isolated cells; the exact check then runs on the remainder.
    nearest_distance = F.least(
        cell_number - F.lag(cell_number).over(tile_window),
        F.lead(cell_number).over(tile_window) - cell_number,
    )
    cells = cells.withColumn(
        "has_company", nearest_distance <= _COLUMN_STRIDE + 1
    ).where(keep_condition)
    neighbour_windows = (
        tile_window.rangeBetween(offset - 1, offset + 1)
        for offset in (-_COLUMN_STRIDE, 0, _COLUMN_STRIDE)
    )
    return cells.withColumn(
        "has_company",
        sum(F.count("*").over(window) for window in neighbour_windows) > 1,
    ).where(keep_condition)


def _with_extremes(cells: DataFrame, width: int) -> DataFrame:
    left = f"cell_x * {width}"
    bottom = f"cell_y * {width}"
    extremes_sql = f"""struct(
        cell_x, cell_y, low_y, high_y,
        {left} + first div {width} AS first_x, {bottom} + first % {width} AS first_y,
        {left} + last div {width} AS last_x, {bottom} + last % {width} AS last_y)"""
    return cells.withColumn("extremes", F.expr(extremes_sql))


def _group_within_tiles(cells: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Assign each cell a ``group``: the id of the first cell in its run of consecutive linked cells.

    A tile is processed by a single task that both generates and uses the ids, so they stay consistent on task retry.
    """
    tile_window = _tile_window(keys)
    is_linked_to_previous = _is_link_guaranteed("before", "extremes", width).eqNullSafe(
        True
    )
    running_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_id = F.max(F.when(~is_linked_to_previous, F.col("id"))).over(running_window)
    return (
        cells.withColumn("before", F.lag("extremes").over(tile_window))
        .withColumn("id", F.monotonically_increasing_id())
        .select(
            "cell_x",
            "cell_y",
            F.struct(*keys).alias("key"),
            "extremes",
            "records",
            group_id.alias("group"),
        )
    )


def _boxes_within_tolerance(near: str, far: str, width: int) -> Column:
    """Check whether two cells' bounding boxes are within the tolerance. ``far`` must not be left of ``near``."""
    gaps_sql = f"{far}.first_x - {near}.last_x, {far}.low_y - {near}.high_y, {near}.low_y - {far}.high_y"
    return F.expr(f"greatest({gaps_sql}) <= {width}")


def _is_link_guaranteed(near: str, far: str, width: int) -> Column:
    """Check for a definite link: bounding boxes suffice in one row or column; otherwise test the points closest in x."""
    is_aligned = f"{near}.cell_x = {far}.cell_x OR {near}.cell_y = {far}.cell_y"
    return _boxes_within_tolerance(near, far, width) & F.expr(
        f"{is_aligned} OR abs({far}.first_y - {near}.last_y) <= {width}"
    )


def _find_cross_group_pairs(cells: DataFrame, width: int) -> DataFrame:
    """Find adjacent cells within tolerance whose groups ``a`` and ``b`` differ, flagging definite links as ``proven``.

    Each pair is keyed by its far cell, which is ``rise`` rows above the near one.
    """
    neighbours_sql = ", ".join(
        f"cell_x + {dx}, cell_y + {dy}, {dy}" for dx, dy in _NEIGHBOUR_OFFSETS
    )
    near_cells = cells.selectExpr(
        "key",
        "group AS a",
        "extremes AS near",
        f"stack({len(_NEIGHBOUR_OFFSETS)}, {neighbours_sql}) AS (cell_x, cell_y, rise)",
    )
    far_cells = cells.selectExpr(*_CELL_JOIN_KEYS, "group AS b", "extremes AS far")
    return (
        near_cells.join(far_cells, _CELL_JOIN_KEYS)
        .where(F.expr("a != b") & _boxes_within_tolerance("near", "far", width))
        .select(
            "a",
            "b",
            *_CELL_JOIN_KEYS,
            "rise",
            _is_link_guaranteed("near", "far", width).alias("proven"),
        )
    )


def _find_diagonal_links(pairs: DataFrame, points: DataFrame, width: int) -> DataFrame:
    """Return the groups ``a`` and ``b`` of the diagonal cell ``pairs`` that contain two linked points.

    Translate the far cell onto the near one, and mirror y if it was below. Two points are then linked if and only if
    neither coordinate of the far one is greater, so a sweep along x only needs to track the lowest far point so far.
    The sweep has at most one step per microsecond of the tolerance.
    """
    pair_cells = pairs.selectExpr(
        "key",
        "struct(cell_x, cell_y, rise, a, b) AS pair",
        "stack(2, cell_x - 1, cell_y - rise, 0L, cell_x, cell_y, 1L) AS (cell_x, cell_y, is_far)",
    )
    transformed_y = f"pair.rise * y - is_far * {width}"
    return (
        Lookup.of(pair_cells)
        .join_to(points, _CELL_JOIN_KEYS, "inner")
        .groupBy("pair", F.expr(f"x - is_far * {width} AS stop"))
        .agg(
            F.expr(f"max({transformed_y}) FILTER (WHERE is_far = 0) AS highest_near"),
            F.expr(f"min({transformed_y}) FILTER (WHERE is_far = 1) AS lowest_far"),
        )
        .withColumn(
            "lowest_far",
            F.min("lowest_far").over(Window.partitionBy("pair").orderBy("stop")),
        )
        .where("lowest_far <= highest_near")
        .select("pair.a", "pair.b")
    )


def _merge_linked_groups(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same group to all cells whose groups are connected by ``links``."""
    component_lookup = Lookup.of(
        connected_components(links).withColumnRenamed("node", "group")
    )
    return (
        component_lookup.join_to(cells, ["group"])
        .withColumn("group", F.coalesce("component", "group"))
        .drop("component")
    )
