"""Listing valuation from comparables: the k nearest neighbours of the same property type."""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.scale.checkpoints import materialize, materialize_with_metrics
from listinglake.scale.joins import Lookup, lookup_join

EARTH_RADIUS_M = 6_371_000
NUM_COMPARABLES = 5

# Radii of the expanding search, in metres. The last is the maximum search distance.
SEARCH_RADII_M = (0, 2, 8, 32, 125, 500, 2000)

# A point's search starts at the largest radius whose grid cell holds at most this many points.
POINTS_PER_CELL = 32

# Broadcast up to this many query points to avoid shuffling the listings.
MAX_BROADCAST_POINTS = 10_000

# Latitude comes first, since sorting is fast only when the leading column has high cardinality.
_POINT_KEY = ("latitude", "longitude", "property_type")

# Earth-centred coordinates in metres. A 3D grid needs no special case for the poles or the
# antimeridian.
_CARTESIAN_EXPRS = (
    f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
    f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
    f"{EARTH_RADIUS_M} * sin(radians(latitude))",
)
_AXIS_STRIDES = (1 << 38, 1 << 19, 1)
_SQUARED_CHORD = " + ".join(f"({n} - peer_{n}) * ({n} - peer_{n})" for n in "xyz")
_HAVERSINE = """pow(sin(radians(north - latitude) / 2), 2)
    + cos(radians(north)) * cos(radians(latitude)) * pow(sin(radians(east - longitude) / 2), 2)"""
_DISTANCE_M = (
    f"int(floor(2 * {EARTH_RADIUS_M} * asin(least(sqrt({_HAVERSINE}), 1)) + 0.5D))"
)


def value_by_comparables(listings: DataFrame, k: int = NUM_COMPARABLES) -> DataFrame:
    """Estimate each geolocated listing's price from its `k` nearest comparables.

    The estimate is the listing's area times the comparables' median price per square metre.
    `listings` has one row per id. Distances are in whole metres, and ties go to the smaller id.
    """
    geolocated = materialize(
        listings.filter("area > 0 AND property_type IS NOT NULL")
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .filter("latitude != 0 OR longitude != 0")
        .select("id", "price", "area", *_POINT_KEY)
    )
    peers = F.expr(f"slice(filter(nearest, peer -> peer.id != id), 1, {k})")
    median_rate = (
        "(get(rates, (size(rates) - 1) div 2) + get(rates, size(rates) div 2)) / 2"
    )
    return (
        lookup_join(geolocated, _find_nearest_neighbours(geolocated, k + 1), _POINT_KEY)
        .withColumn("peers", peers)
        .withColumn("rates", F.expr("array_sort(peers.rate)"))
        .selectExpr(
            "id",
            "price",
            "size(peers) AS comparable_count",
            "get(peers, 0).id AS nearest_id",
            "array_max(peers.metres) AS farthest_m",
            f"area * ({median_rate}) AS comparable_price",
            "price / comparable_price AS price_ratio",
        )
    )


def _find_nearest_neighbours(geolocated: DataFrame, k: int) -> DataFrame:
    """Find the `k` nearest same-type listings per distinct point, including those at the point.

    Only the `k` smallest ids at a point can be selected as neighbours, which caps the candidates
    per address. The radius expands only for points with too few neighbours. Those points are
    sparse, so each listing joins to a bounded number of them, however dense its city is.
    """
    id_rank = F.row_number().over(Window.partitionBy(*_POINT_KEY).orderBy("id"))
    candidates = materialize(
        geolocated.withColumn("place", id_rank).filter(F.col("place") <= k)
    )
    distance_rank = F.row_number().over(
        Window.partitionBy(*_POINT_KEY).orderBy("metres", "id")
    )
    points_by_radius = _group_by_initial_radius(
        candidates.filter("place = 1").select(*_POINT_KEY)
    )
    pending, results = [], []
    for radius in sorted(points_by_radius):
        queries, metrics = materialize_with_metrics(
            reduce(DataFrame.union, pending, points_by_radius[radius]),
            F.expr("count(*) AS points"),
        )
        neighbours = materialize(
            _pairs_in_reach(
                queries, candidates, radius, metrics["points"] <= MAX_BROADCAST_POINTS
            )
            .withColumn("place", distance_rank)
            .filter((F.col("place") <= k) & (F.col("metres") <= radius))
            .groupBy(*_POINT_KEY)
            .agg(
                F.expr("sort_array(collect_list(struct(metres, id, rate))) AS nearest")
            )
        )
        is_complete = (F.size("nearest") == k) | F.lit(radius == SEARCH_RADII_M[-1])
        results.append(neighbours.filter(is_complete))
        pending = [neighbours.filter(~is_complete).select(*_POINT_KEY)]
    return reduce(DataFrame.union, results)


def _group_by_initial_radius(points: DataFrame) -> dict[int, DataFrame]:
    """Group points by initial search radius, down to the smallest radius that any point needs.

    The initial radius does not affect the result. This choice lets most points skip radii that
    return too few neighbours, while bounding the number of points that start in one grid cell.
    """
    points_by_radius = {}
    for radius in reversed(SEARCH_RADII_M[1:]):
        indexed = _with_cartesian_coords(points).select(
            *_POINT_KEY, _grid_cell_key(radius).alias("cube")
        )
        sizes = indexed.groupBy("cube").count()
        dense_cells = Lookup(
            sizes.filter(F.col("count") > POINTS_PER_CELL).select("cube"), ["cube"]
        )
        if not dense_cells.count:
            return points_by_radius | {radius: points}
        points_by_radius[radius] = dense_cells.attach(indexed, "left_anti").select(
            *_POINT_KEY
        )
        points = materialize(
            dense_cells.attach(indexed, "left_semi").select(*_POINT_KEY)
        )
    return points_by_radius | {SEARCH_RADII_M[0]: points}


def _pairs_in_reach(
    points: DataFrame, offered: DataFrame, radius: int, few: bool
) -> DataFrame:
    """Join each point to same-type listings whose distance may round to `radius` or less.

    `offered` holds the candidate listings. If `few` is true, the points are broadcast.
    """
    offsets = map(sum, product(*((0, stride) for stride in _AXIS_STRIDES)))
    cell_offsets = F.explode(
        F.array(*(F.lit(offset).cast("bigint") for offset in offsets))
    )
    queries = _with_cartesian_coords(points).withColumn("step", cell_offsets)
    queries = queries.withColumn("cube", _grid_cell_key(radius, F.col("step")))
    candidates = _with_cartesian_coords(offered).select(
        _grid_cell_key(radius).alias("cube"),
        "property_type",
        *(F.col(axis).alias(f"peer_{axis}") for axis in "xyz"),
        *map(
            F.expr,
            ["latitude AS north", "longitude AS east", "id", "price / area AS rate"],
        ),
    )
    # Prefilter on chord length, a much cheaper lower bound on the great-circle distance.
    return (
        (F.broadcast(queries) if few else queries)
        .join(candidates, ["cube", "property_type"])
        .filter(F.expr(_SQUARED_CHORD) <= _padded_radius(radius) ** 2)
        .select(*_POINT_KEY, "id", "rate", F.expr(_DISTANCE_M).alias("metres"))
    )


def _padded_radius(radius: int) -> float:
    return radius + 0.501


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip("xyz", map(F.expr, _CARTESIAN_EXPRS))))


def _grid_cell_key(radius: int, offset: Column | None = None) -> Column:
    """Build a join key from the property type and the point's grid cell.

    If given, `offset` selects one of the eight cells around the point's nearest grid corner. Cells
    are twice as wide as the padded radius, so those eight cover its search range. Adjacent cells
    never share a key. Distant cells may collide, but the distance filter drops the extra pairs.
    """
    width = 2 * _padded_radius(radius)
    shift = 0 if offset is None else 0.5
    terms = (
        F.floor(F.col(n) / width - shift) * stride
        for n, stride in zip("xyz", _AXIS_STRIDES)
    )
    return sum(terms, F.lit(0) if offset is None else offset).bitwiseXOR(
        F.xxhash64("property_type")
    )
