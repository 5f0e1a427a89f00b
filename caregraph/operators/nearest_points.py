"""Exact k-nearest-neighbor search by great-circle distance, without a cross join.

Distinct target locations are sorted along a Z-order curve and packed into a tree of bounding boxes.
Each origin traverses the tree from the root. At every level it expands only the boxes whose minimum
distance is within the maximum distance to a box known to contain k targets. Boxes are packed by count,
so dense regions need no more levels than sparse ones. The boxes use 3D Cartesian coordinates, so the
poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join, repartition_for_expansion
from caregraph.operators.ordered import with_row_number
from caregraph.operators.ranking import top_k
from caregraph.workspace import materialize

EARTH_RADIUS_KM = 6_371
BRANCHING_FACTOR = 16

_LOCATION_COLUMNS = ["lat", "lon"]
_CARTESIAN_AXES = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}
_BOUND_AGGREGATES = {"low": "min", "high": "max"}
_Z_ORDER_BITS = 21

# Floating-point error must not prune a box that ties for the k-th rank, or break a tie between distances.
_DISTANCE_TOLERANCE = 1e-9
_KM_DECIMALS = 9


def nearest_points(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    branching_factor: int = BRANCHING_FACTOR,
) -> DataFrame:
    """Return up to ``k`` nearest targets per ``origin``, as ``place`` (the rank), ``target`` and ``distance_km``.

    Both inputs have a unique ``id``, and ``lat`` and ``lon`` in degrees. Rows with null or out-of-range coordinates
    are ignored. Ties are broken by the smaller id. ``branching_factor`` does not affect the result.
    """
    has_valid_coordinates = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    origins = origins.filter(has_valid_coordinates)
    leaves, *levels = _build_bounding_box_levels(
        targets.filter(has_valid_coordinates), k, branching_factor
    )

    frontier = (
        origins.select(*_LOCATION_COLUMNS)
        .distinct()
        .withColumn("box", F.lit(0).cast("bigint"))
    )
    for boxes in reversed(levels):
        frontier = _prune_boxes(_opened(frontier, boxes, branching_factor), k)
    candidate_leaves = _opened(frontier, leaves, branching_factor)
    candidates = candidate_leaves.select(
        *_LOCATION_COLUMNS,
        F.explode("targets").alias("target"),
        _haversine_km().alias("distance_km"),
    )
    nearest = top_k(
        candidates,
        _LOCATION_COLUMNS,
        [F.round("distance_km", _KM_DECIMALS), "target"],
        k,
    )
    return lookup_join(origins, nearest, _LOCATION_COLUMNS).selectExpr(
        "id AS origin", "place", "target", "distance_km"
    )


def _build_bounding_box_levels(
    targets: DataFrame, k: int, branching_factor: int
) -> list[DataFrame]:
    """Build the tree levels bottom-up. Each leaf is a distinct location with its ``k`` smallest target ids."""
    sites = (
        top_k(targets, _LOCATION_COLUMNS, ["id"], k)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.collect_list("id").alias("targets"))
    )
    sites = sites.withColumns(
        {
            "curve": F.lit(0),
            **{axis: F.expr(value) for axis, value in _CARTESIAN_AXES.items()},
        }
    )
    numbered = with_row_number(
        materialize(sites, "sites"),
        ["curve"],
        [_z_order(), *_LOCATION_COLUMNS],
        "number",
    )
    leaf_bounds = [
        f"{axis} AS {bound}_{axis}"
        for axis in _CARTESIAN_AXES
        for bound in _BOUND_AGGREGATES
    ]
    site_exprs = (
        "lat AS site_lat",
        "lon AS site_lon",
        "targets",
        "size(targets) AS n_targets",
    )
    levels = [
        materialize(
            numbered.selectExpr("number - 1 AS box", *site_exprs, *leaf_bounds), "sites"
        )
    ]

    parent_bounds = [
        F.expr(f"{agg}({bound}_{axis}) AS {bound}_{axis}")
        for axis in _CARTESIAN_AXES
        for bound, agg in _BOUND_AGGREGATES.items()
    ]
    n_sites = levels[0].count()
    while branching_factor ** len(levels) < n_sites:
        by_parent = levels[-1].groupBy(F.expr(f"box div {branching_factor} AS box"))
        levels.append(
            materialize(
                by_parent.agg(F.sum("n_targets").alias("n_targets"), *parent_bounds),
                "boxes",
            )
        )
    return levels


def _z_order() -> Column:
    cells = [
        f"bigint(({axis} + 1) * {2 ** (_Z_ORDER_BITS - 1) - 1})"
        for axis in _CARTESIAN_AXES
    ]
    interleaved_bits = " + ".join(
        f"{2**axis_index} * bit_get({cell}, bit)"
        for axis_index, cell in enumerate(cells)
    )
    return F.expr(
        f"aggregate(sequence({_Z_ORDER_BITS - 1}, 0), 0L, (code, bit) -> 8 * code + {interleaved_bits})"
    )


def _opened(
    frontier: DataFrame, child_boxes: DataFrame, branching_factor: int
) -> DataFrame:
    """Expand the ``frontier`` by one level, pairing each origin location with the children of its boxes."""
    children = child_boxes.withColumn("within", F.expr(f"box div {branching_factor}"))
    return lookup_join(
        repartition_for_expansion(frontier, *_LOCATION_COLUMNS).withColumnRenamed(
            "box", "within"
        ),
        children,
        "within",
    )


def _prune_boxes(boxes: DataFrame, k: int) -> DataFrame:
    def euclidean_norm(axis_template: str) -> Column:
        return F.expr(
            f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in _CARTESIAN_AXES)})"
        )

    min_distance = euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
    max_distance = euclidean_norm("greatest({0} - low_{0}, high_{0} - {0})")
    with_xyz = boxes.withColumns(
        {axis: F.expr(value) for axis, value in _CARTESIAN_AXES.items()}
    )
    search_radius = F.when(F.col("n_targets") >= k, max_distance).otherwise(
        float("inf")
    )
    bounded = with_xyz.select(
        *_LOCATION_COLUMNS,
        "box",
        min_distance.alias("nearest"),
        search_radius.alias("reach"),
    )
    bounded = bounded.withColumn(
        "reach", F.min("reach").over(Window.partitionBy(*_LOCATION_COLUMNS))
    )
    return bounded.filter(
        F.col("nearest") <= F.col("reach") + _DISTANCE_TOLERANCE
    ).select(*_LOCATION_COLUMNS, "box")


def _haversine_km() -> Column:
    haversine = """pow(sin(radians(site_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(site_lat)) * pow(sin(radians(site_lon - lon) / 2), 2)"""
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))")
