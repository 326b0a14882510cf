"""Shared cabs: seat riders with others who live nearby, until no two cabs could become one.

Homes fall into cells so small that any riders of a cell may share.  Full cabs are taken
out of each cell at once and can never grow, so at most one part-filled cab is left there.
Those few then join neighbouring ones, best fits first, until none can.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.geo import EARTH_RADIUS_KM, haversine_km_r3
from cabwise.operators.spatial import GROUP
from cabwise.sources.sinks import materialized

#: Riders of one cell that are lined up in one task.
LINE = 10_000
MEMBERS = "members"


def _cell_height(max_km: float) -> float:
    """Degrees of latitude of a cell whose diagonal stays below ``max_km``."""
    return math.degrees(0.999 * max_km / math.sqrt(2) / EARTH_RADIUS_KM)


def _cell_width(band: Column, height: float) -> Column:
    """Degrees of longitude of the cells in a band of latitude, which are widest at its edge towards the equator."""
    edge = F.least(F.abs(band * height), F.abs((band + 1) * height))
    return F.lit(height) / F.greatest(F.cos(F.radians(edge)), F.lit(1e-6))


def _fill(riders: DataFrame, line: list[str], seats: int) -> tuple[DataFrame, DataFrame]:
    """Full cabs of the riders in each ``line``, and the riders left over."""
    place = F.row_number().over(Window.partitionBy(*line).orderBy("employee_id")) - 1
    size = F.count(F.lit(1)).over(Window.partitionBy(*line))
    placed = riders.withColumn("_cab", F.floor(place / seats)).withColumn("_full", F.col("_cab") < F.floor(size / seats))
    return _gather(placed.where("_full"), [*line, "_cab"]), placed.where("NOT _full").drop("_cab", "_full")


def _gather(riders: DataFrame, cab: list[str]) -> DataFrame:
    """One row per cab: its group and its members by rising id."""
    member = F.struct("employee_id", "home_lat", "home_lon", "escort")
    return riders.groupBy(*cab).agg(F.sort_array(F.collect_list(member)).alias(MEMBERS)).select(*GROUP, MEMBERS)


def _mergeable(cabs: DataFrame, seats: int, max_km: float) -> DataFrame:
    """``a, b``: the members of every two cabs of a group that could share one.

    Their first members live at most ``max_km`` apart, so only cells within that reach meet.
    """
    height = _cell_height(max_km)
    first = F.col(MEMBERS)[0]
    band = F.floor(first["home_lat"] / height)
    one = cabs.select(*GROUP, F.col(MEMBERS).alias("b"), band.alias("_band"), F.floor(first["home_lon"] / _cell_width(band, height)).alias("_cell"))
    reach = math.degrees((max_km + 0.001) / EARTH_RADIUS_KM)
    farthest = F.least(F.abs(first["home_lat"]) + reach, F.lit(89.9))
    across = F.lit(reach * 1.01) / F.cos(F.radians(farthest))
    other = cabs.select(*GROUP, F.col(MEMBERS).alias("a"), first["home_lon"].alias("_lon"), across.alias("_across"), F.explode(F.sequence(F.floor((first["home_lat"] - reach) / height), F.floor((first["home_lat"] + reach) / height))).alias("_band"))
    width = _cell_width(F.col("_band"), height)
    other = other.withColumn("_cell", F.explode(F.sequence(F.floor((F.col("_lon") - F.col("_across")) / width), F.floor((F.col("_lon") + F.col("_across")) / width))))
    near = F.forall("a", lambda x: F.forall("b", lambda y: haversine_km_r3(x["home_lat"], x["home_lon"], y["home_lat"], y["home_lon"]) <= max_km))
    pairs = other.join(one, [*GROUP, "_band", "_cell"])
    return pairs.where((F.col("a")[0]["employee_id"] < F.col("b")[0]["employee_id"]) & (F.size("a") + F.size("b") <= seats) & near).select(*GROUP, "a", "b")


def _merge_all(cabs: DataFrame, seats: int, max_km: float) -> DataFrame:
    """``cabs`` after all merges.  In each round the pairs merge that both cabs prefer, fuller ones first.

    The pair preferred most of all always merges, so every round makes progress.
    """
    cabs = materialized(cabs)
    while True:
        pairs = _mergeable(cabs, seats, max_km)
        ids = [F.col(side)[0]["employee_id"] for side in ("a", "b")]
        rank = F.struct((F.size("a") + F.size("b")).alias("size"), F.xxhash64(*ids).alias("draw"), ids[0].alias("a"), ids[1].alias("b"))
        pairs = materialized(pairs.withColumn("_rank", rank))
        if pairs.isEmpty():
            return cabs
        wishes = pairs.select("_rank", F.explode(F.array("_rank.a", "_rank.b")).alias("cab")).groupBy("cab").agg(F.max("_rank").alias("_rank"))
        agreed = wishes.groupBy("_rank").count().where("count = 2").select("_rank")
        merged = pairs.join(agreed, "_rank").select(*GROUP, F.sort_array(F.concat("a", "b")).alias(MEMBERS), F.array("_rank.a", "_rank.b").alias("_gone"))
        gone = merged.select(F.explode("_gone").alias("_id"))
        cabs = materialized(cabs.join(gone, F.col(MEMBERS)[0]["employee_id"] == F.col("_id"), "left_anti").unionByName(merged.drop("_gone")))


def share_cabs(riders: DataFrame, seats: int = 4, max_km: float = 6.0) -> DataFrame:
    """``employee_id, hub, transport_shift, cab, cab_riders, needs_escort`` for every rider.

    ``riders`` have a hub, a wave, a home point and ``escort``, whether they need one.  A cab
    holds at most ``seats`` riders of one hub and wave, every two of them at most ``max_km``
    apart, and no two cabs could be merged.  ``cab`` is the smallest id of its riders.
    """
    height = _cell_height(max_km)
    placed = riders.withColumn("_band", F.floor(F.col("home_lat") / height))
    placed = placed.withColumn("_cell", F.floor(F.col("home_lon") / _cell_width(F.col("_band"), height)))
    cell = [*GROUP, "_band", "_cell"]
    lines = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / LINE).alias("_lines"))
    placed = placed.join(lines, cell).withColumn("_line", F.pmod(F.xxhash64("employee_id"), "_lines"))
    full, rest = _fill(placed, [*cell, "_line"], seats)
    more, rest = _fill(rest, cell, seats)
    cabs = full.unionByName(more).unionByName(_merge_all(_gather(rest, cell), seats, max_km))
    rider = F.explode(F.col(f"{MEMBERS}.employee_id")).alias("employee_id")
    escort = F.exists(MEMBERS, lambda x: x["escort"]).alias("needs_escort")
    return cabs.select(rider, *GROUP, F.col(MEMBERS)[0]["employee_id"].alias("cab"), F.size(MEMBERS).alias("cab_riders"), escort)
