"""Spatial jobs: nearest hub, pairwise distances, pooling pairs, group geometry.

Pairwise jobs are quadratic by definition.  They run as blocked self-joins:
each group (or grid-cell pair) is cut into blocks of at most ``block_rows``
points and every block pair is one join key, so a hot group holding a third
of all riders spreads over many tasks instead of one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.functions.geo import EARTH_RADIUS_KM, chord_km_r3, haversine_km, project_x, project_y, unit_vector
from cabwise.functions.numeric import round_even
from cabwise.operators.blocks import pair_distance_sums
from cabwise.operators.common import bounded_broadcast, broadcast_array, spread
from cabwise.policy import DEFAULT_POLICY, Policy

GROUP = ["hub", "transport_shift"]
DEFAULT_BLOCK_ROWS = 2048


def rider_points(users: DataFrame) -> DataFrame:
    """Transport users with a hub, a wave and both coordinates."""
    return users.filter(
        F.col("hub").isNotNull() & F.col("transport_shift").isNotNull() & F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull()
    ).select("employee_id", "hub", "transport_shift", "home_lat", "home_lon")


# --- nearest hub ------------------------------------------------------------------


def with_hub_array(df: DataFrame, hubs: DataFrame) -> DataFrame:
    """Attach all hubs, projected, to every row as one array."""
    fields = ["hub_ord", "hub_name", project_x("longitude").alias("x"), project_y("latitude").alias("y")]
    return df.join(broadcast_array(hubs, fields, "_hubs"), F.lit(True), "inner")


def _planar(xc: Column, yc: Column, h) -> Column:
    return F.sqrt(F.pow(xc - h["x"], 2) + F.pow(yc - h["y"], 2))


def nearest_hub(users: DataFrame, hubs: DataFrame, keep: tuple = ()) -> DataFrame:
    """Nearest hub in the local plane (ties to the smaller hub_ord), ignoring capacity.

    The hubs travel as a single broadcast array and ``array_min(transform(...))``
    picks the nearest per row: no join key, no shuffle of the riders.
    """
    pts = users.filter(F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
    pts = pts.withColumns({"_x": project_x("home_lon"), "_y": project_y("home_lat")})
    j = with_hub_array(pts, hubs)
    best = F.array_min(F.transform("_hubs", lambda h: F.struct(_planar(F.col("_x"), F.col("_y"), h).alias("d"), h["hub_ord"].alias("o"), h["hub_name"].alias("n"))))
    own = F.filter("_hubs", lambda h: h["hub_name"] == F.col("hub"))
    return j.select(
        "employee_id",
        F.col("hub").alias("assigned_hub"),
        best["n"].alias("pickup_hub"),
        round_even(best["d"] / 1000.0, 2).alias("pickup_distance_km"),
        (~F.coalesce(best["n"] == F.col("hub"), F.lit(False))).alias("changed"),
        (best["d"] / 1000.0).alias("_nearest_km"),
        F.when(F.size(own) > 0, _planar(F.col("_x"), F.col("_y"), own[0]) / 1000.0).alias("_assigned_km"),
        *keep,
    )


def hub_reassignment_impact(alloc: DataFrame) -> DataFrame:
    """Riders per (assigned, nearest) hub pair and the mean planar km saved."""
    a = alloc.filter(F.col("assigned_hub").isNotNull())
    saving = F.when(F.col("assigned_hub") == F.col("pickup_hub"), F.lit(0.0)).otherwise(F.col("_assigned_km") - F.col("_nearest_km"))
    return a.groupBy("assigned_hub", "pickup_hub").agg(F.count(F.lit(1)).alias("riders"), round_even(F.avg(saving), 2).alias("avg_saving_km")).withColumn(
        "avg_saving_km", F.when(F.col("assigned_hub") == F.col("pickup_hub"), F.lit(0.0)).otherwise(F.col("avg_saving_km"))
    )


# --- blocked pair joins ----------------------------------------------------------------


def _with_blocks(pts: DataFrame, keys: list[str], block_rows: int, name: str) -> DataFrame:
    """Add ``name`` = block count of each key group (ceil(n / block_rows))."""
    counts = pts.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias(name))
    return counts


def group_pairs(pts: DataFrame, group: list[str], ordered: bool, with_self: bool, block_rows: int = DEFAULT_BLOCK_ROWS, cols=("employee_id", "home_lat", "home_lon")) -> DataFrame:
    """All pairs of points within each group, as a blocked self-join.

    ordered=True yields every (a, b) with a != b (plus a == b when with_self);
    ordered=False yields each unordered pair once with a.id < b.id.
    Columns of the two sides get suffixes ``_a`` and ``_b``.
    """
    nb = _with_blocks(pts, group, block_rows, "_nb")
    p = pts.join(nb, group, "inner").withColumn("_blk", F.pmod(F.xxhash64("employee_id"), F.col("_nb")).cast("int"))
    left = p.select(*group, F.col("_blk").alias("_bi"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_bj"), *[F.col(c).alias(f"{c}_a") for c in cols])
    right = p.select(*group, F.col("_blk").alias("_bj"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_bi"), *[F.col(c).alias(f"{c}_b") for c in cols])
    if not ordered:
        left = left.filter(F.col("_bi") <= F.col("_bj"))
        right = right.filter(F.col("_bi") <= F.col("_bj"))
    keys = [*group, "_bi", "_bj"]
    j = spread(left, *keys).join(spread(right, *keys), keys, "inner")
    ida, idb = F.col("employee_id_a"), F.col("employee_id_b")
    if ordered:
        cond = F.lit(True) if with_self else (ida != idb)
    else:
        cond = (F.col("_bi") < F.col("_bj")) | (ida < idb)
    j = j.filter(cond)
    if not ordered:
        # order each cross-block pair so that a < b
        swap = ida > idb
        j = j.select(
            *group,
            *[F.when(swap, F.col(f"{c}_b")).otherwise(F.col(f"{c}_a")).alias(f"{c}_a") for c in cols],
            *[F.when(swap, F.col(f"{c}_a")).otherwise(F.col(f"{c}_b")).alias(f"{c}_b") for c in cols],
        )
    else:
        j = j.drop("_bi", "_bj")
    return j


_GLOBE = ["_gx", "_gy", "_gz"]


def _on_globe(pts: DataFrame) -> DataFrame:
    """Add the homes' unit vectors: trigonometry once a point instead of once a pair."""
    return pts.withColumns(dict(zip(_GLOBE, unit_vector("home_lat", "home_lon"))))


def _pair_km() -> Column:
    return chord_km_r3(*[[F.col(f"{c}_{side}") for c in _GLOBE] for side in "ab"])


def distance_matrix(users: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every ordered pair of riders of the same (hub, wave), diagonal included."""
    pairs = group_pairs(_on_globe(rider_points(users)), GROUP, ordered=True, with_self=True, block_rows=block_rows, cols=("employee_id", *_GLOBE))
    return pairs.select(*GROUP, F.col("employee_id_a").alias("src"), F.col("employee_id_b").alias("dst"), _pair_km().alias("km"))


def group_compactness(users: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean 3-decimal distance over unordered pairs per group (0 for one rider).

    Each block pair of a group reduces to one sum inside its task; a group
    never materialises in one task and no pair rows are shuffled.
    """
    pts = rider_points(users)
    sums = pair_distance_sums(pts.select(*GROUP, "employee_id", "home_lat", "home_lon"), GROUP, block_rows)
    sizes = pts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("riders"))
    out = sizes.join(sums, GROUP, "left")
    # mean of milli-km integers, rounded half-even directly: a tie stays a tie
    return out.select(*GROUP, "riders", F.coalesce(F.rint(F.col("_s") / F.col("_p")) / 1000.0, F.lit(0.0)).alias("compactness_km"))


def group_scatter(users: DataFrame) -> DataFrame:
    """Mean 3-decimal distance to the group's (mean lat, mean lon) centre."""
    pts = rider_points(users)
    centres = pts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("riders"), F.avg("home_lat").alias("centre_lat"), F.avg("home_lon").alias("centre_lon"))
    j = pts.join(centres, GROUP, "inner")
    d = F.rint(haversine_km("home_lat", "home_lon", "centre_lat", "centre_lon") * 1000.0).cast("long")
    agg = j.groupBy(*GROUP, "riders", "centre_lat", "centre_lon").agg(F.avg(d).alias("_m"))
    return agg.select(*GROUP, "riders", "centre_lat", "centre_lon", F.when(F.col("riders") > 1, F.rint(F.col("_m")) / 1000.0).otherwise(F.lit(0.0)).alias("scatter_km"))


# --- grid range join ------------------------------------------------------------------

_FORWARD = [(0, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]


def grid_pairs(pts: DataFrame, group: list[str], cell_lat_deg: Column | float, cell_lon_deg: Column | float, block_rows: int = DEFAULT_BLOCK_ROWS, cols=("employee_id", "home_lat", "home_lon")) -> DataFrame:
    """Candidate pairs of points in the same or adjacent grid cells, each
    unordered pair once (a < b by employee_id), as a blocked equi-join.

    Each point is first member of the pairs of its cell and of its four
    forward neighbours; a cell pair is a join key, and a crowded cell pair is
    split into blocks of ``block_rows`` points per side.
    """
    cl = cell_lat_deg if isinstance(cell_lat_deg, Column) else F.lit(float(cell_lat_deg))
    co = cell_lon_deg if isinstance(cell_lon_deg, Column) else F.lit(float(cell_lon_deg))
    p = pts.withColumns({"_cy": F.floor(F.col("home_lat") / cl), "_cx": F.floor(F.col("home_lon") / co)})
    counts = p.groupBy(*group, "_cx", "_cy").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_nb"))
    p = p.join(counts, [*group, "_cx", "_cy"], "inner").withColumn("_blk", F.pmod(F.xxhash64("employee_id"), F.col("_nb")).cast("int"))
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _FORWARD])
    # first member: cell pair (c, c + o); needs the block count of c + o
    first = p.select(*group, "_cx", "_cy", "_blk", *cols, F.explode(offs).alias("_o"))
    first = first.select(*group, F.col("_cx").alias("_c1x"), F.col("_cy").alias("_c1y"), (F.col("_cx") + F.col("_o.dx")).alias("_c2x"), (F.col("_cy") + F.col("_o.dy")).alias("_c2y"), F.col("_blk").alias("_bi"), *[F.col(c).alias(f"{c}_a") for c in cols])
    nb2 = counts.select(*group, F.col("_cx").alias("_c2x"), F.col("_cy").alias("_c2y"), F.col("_nb").alias("_nb2"))
    first = first.join(nb2, [*group, "_c2x", "_c2y"], "inner").withColumn("_bj", F.explode(F.sequence(F.lit(0), F.col("_nb2") - 1))).drop("_nb2")
    # second member: cell pair (c - o, c); needs the block count of c - o
    second = p.select(*group, "_cx", "_cy", "_blk", *cols, F.explode(offs).alias("_o"))
    second = second.select(*group, (F.col("_cx") - F.col("_o.dx")).alias("_c1x"), (F.col("_cy") - F.col("_o.dy")).alias("_c1y"), F.col("_cx").alias("_c2x"), F.col("_cy").alias("_c2y"), F.col("_blk").alias("_bj"), *[F.col(c).alias(f"{c}_b") for c in cols])
    nb1 = counts.select(*group, F.col("_cx").alias("_c1x"), F.col("_cy").alias("_c1y"), F.col("_nb").alias("_nb1"))
    second = second.join(nb1, [*group, "_c1x", "_c1y"], "inner").withColumn("_bi", F.explode(F.sequence(F.lit(0), F.col("_nb1") - 1))).drop("_nb1")
    keys = [*group, "_c1x", "_c1y", "_c2x", "_c2y", "_bi", "_bj"]
    j = spread(first, *keys).join(spread(second, *keys), keys, "inner")
    same_cell = (F.col("_c1x") == F.col("_c2x")) & (F.col("_c1y") == F.col("_c2y"))
    ida, idb = F.col("employee_id_a"), F.col("employee_id_b")
    j = j.filter(~same_cell | (ida < idb))
    swap = ida > idb
    return j.select(
        *group,
        *[F.when(swap, F.col(f"{c}_b")).otherwise(F.col(f"{c}_a")).alias(f"{c}_a") for c in cols],
        *[F.when(swap, F.col(f"{c}_a")).otherwise(F.col(f"{c}_b")).alias(f"{c}_b") for c in cols],
    )


def pooling_pairs(users: DataFrame, max_km: float = 6.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Unordered rider pairs of the same (hub, wave) within ``max_km`` (3-decimal km).

    Range join on a degree grid: a cell is max_km tall in latitude and, in
    longitude, wide enough at the highest latitude present, so every pair
    within range lies in the same or an adjacent cell.  Exact filter after.
    """
    pts = rider_points(users)
    reach = (max_km + 0.001) / EARTH_RADIUS_KM  # radians, slack for the 3-decimal rounding
    lat_deg = math.degrees(reach) * 1.000001
    band = pts.agg(F.max(F.abs("home_lat")).alias("_m"))
    lon_deg = band.select((F.lit(lat_deg) / F.greatest(F.cos(F.radians(F.least(F.col("_m") + F.lit(lat_deg), F.lit(89.9)))), F.lit(1e-6))).alias("_w"))
    pts = pts.join(F.broadcast(lon_deg), F.lit(True), "inner")
    pairs = grid_pairs(_on_globe(pts), GROUP, lat_deg, F.col("_w"), block_rows, ("employee_id", *_GLOBE))
    return pairs.withColumn("km", _pair_km()).filter(F.col("km") <= max_km).select(*GROUP, F.col("employee_id_a").alias("a"), F.col("employee_id_b").alias("b"), "km")


# --- group statistics -------------------------------------------------------------------


def standardize_by_group(users: DataFrame) -> DataFrame:
    """z-scores of home_lat and home_lon within each (hub, wave), population std; 0 when constant."""
    pts = rider_points(users)
    stats = pts.groupBy(*GROUP).agg(
        F.avg("home_lat").alias("_mlat"), F.stddev_pop("home_lat").alias("_slat"), F.avg("home_lon").alias("_mlon"), F.stddev_pop("home_lon").alias("_slon")
    )
    j = pts.join(bounded_broadcast(stats), GROUP, "inner")
    return j.select("employee_id", *GROUP, _z("home_lat", "_mlat", "_slat").alias("z_lat"), _z("home_lon", "_mlon", "_slon").alias("z_lon"))


def _z(v: str, m: str, s: str) -> Column:
    return F.when(F.col(s) > 0, (F.col(v) - F.col(m)) / F.col(s)).otherwise(F.lit(0.0))


def cluster_search_range(users: DataFrame) -> DataFrame:
    n = F.col("riders")
    s = F.greatest(F.lit(2), (n / 12).cast("int"))
    out = rider_points(users).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("riders"))
    out = out.withColumns({"k_min": F.greatest(F.lit(2), s - 2).cast("int"), "k_max": (s + 2).cast("int")})
    return out.withColumn("usable_k_max", F.when(n > 2, F.least(F.col("k_max"), (n - 1).cast("int"))).cast("int"))


def density_grid(users: DataFrame, gridsize: int = 25, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Counts of rider homes per hexagonal cell (x = longitude, y = latitude).

    Two offset rectangular lattices cover the service box; each home goes to the nearer
    lattice centre (hexagon metric with the sqrt(3) aspect).  Homes outside the box are
    counted in one row without a cell.
    """
    lat0, lat1, lon0, lon1 = policy.service_box
    served = F.col("home_lat").between(lat0, lat1) & F.col("home_lon").between(lon0, lon1)
    pts = users.filter(F.col("home_lat").isNotNull() & F.col("home_lon").isNotNull())
    step_x, step_y = (lon1 - lon0) / gridsize, (lat1 - lat0) / int(gridsize / math.sqrt(3))
    j = pts.withColumns({"_served": served, "_x0": F.lit(lon0), "_y0": F.lit(lat0), "_sx": F.lit(step_x), "_sy": F.lit(step_y)})
    ix = (F.col("home_lon") - F.col("_x0")) / F.col("_sx")
    iy = (F.col("home_lat") - F.col("_y0")) / F.col("_sy")
    j = j.withColumns({"_ix": ix, "_iy": iy})
    ix1, iy1 = F.rint("_ix"), F.rint("_iy")
    ix2, iy2 = F.floor("_ix"), F.floor("_iy")
    d1 = F.pow(F.col("_ix") - ix1, 2) + 3.0 * F.pow(F.col("_iy") - iy1, 2)
    d2 = F.pow(F.col("_ix") - ix2 - 0.5, 2) + 3.0 * F.pow(F.col("_iy") - iy2 - 0.5, 2)
    first = d1 < d2
    cell = j.select(
        *[
            F.when(F.col("_served"), value).alias(name)
            for name, value in {
                "lattice": F.when(first, 0).otherwise(1),
                "col": F.when(first, ix1).otherwise(ix2).cast("int"),
                "row": F.when(first, iy1).otherwise(iy2).cast("int"),
                "centre_lon": F.when(first, F.col("_x0") + ix1 * F.col("_sx")).otherwise(F.col("_x0") + (ix2 + 0.5) * F.col("_sx")),
                "centre_lat": F.when(first, F.col("_y0") + iy1 * F.col("_sy")).otherwise(F.col("_y0") + (iy2 + 0.5) * F.col("_sy")),
            }.items()
        ]
    )
    return cell.groupBy("lattice", "col", "row").agg(F.count(F.lit(1)).alias("riders"), F.first("centre_lon").alias("centre_lon"), F.first("centre_lat").alias("centre_lat"))
