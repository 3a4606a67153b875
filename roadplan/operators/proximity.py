"""Spatio-temporal range join: which earlier incidents started within a time
window before an incident and within a radius of it.

An inequality-only join would be planned as a nested loop over all pairs. We
turn it into equi-joins on a grid:

* time buckets as wide as the window, so a partner lies in the incident's
  bucket or the one before it;
* latitude bands of radius/k degrees and, per band, longitude cells wide
  enough for the band's highest latitude, so a partner lies within k cells in
  both directions (longitude cells wrap at the antimeridian).

Pairs are exact: the grid only prunes, a residual predicate decides.

For counting, the rows that meet in a cell are compared as arrays, and one number
for each incident and cell leaves the task. Only where very many incidents crowd in
a cell, timelines are used: there, cells that lie entirely inside the radius (every corner within
it) need no distance test: their count is a rank lookup in a per-cell,
per-bucket timeline. A dense cluster of incidents therefore costs a sort, not
a quadratic number of pairs; only cells crossing the circle are paired.

A cell with very many rows is paired in blocks, each a task's work of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplan.config import EARTH_RADIUS_KM
from roadplan.functions.geo import haversine_km, km_to_lat_degrees
from roadplan.session import materialise

_MARGIN = 1e-9
BLOCK_ROWS = 5000  # of a cell and time bucket; a task compares a block with a block
CROWDED = 20_000  # rows of a cell and time bucket from which counts come from timelines
PAIRS_AT_ONCE = 50_000  # compared in one step, so that they stay in a core's cache
PARTS = 4  # of a shuffle partition, compared one after the other


@dataclass(frozen=True)
class ProximitySpec:
    radius_km: float = 3.0
    window_hours: float = 3.0
    cells_per_radius: int = 1

    @property
    def window_us(self) -> int:
        return int(round(self.window_hours * 3600 * 1_000_000))

    @property
    def band_deg(self) -> float:
        return km_to_lat_degrees(self.radius_km) * (1 + _MARGIN) / self.cells_per_radius


def _epoch_us(ts: Column) -> Column:
    return F.unix_micros(ts)


def _lon_cells(spec: ProximitySpec, band: Column) -> Column:
    """Number of equal longitude cells in a latitude band, each at least as wide
    as radius/k at the highest latitude within k bands of it (1 near the poles)."""
    k, h = spec.cells_per_radius, spec.band_deg
    lo = F.lit(-90.0) + (band - k) * h
    hi = F.lit(-90.0) + (band + k + 1) * h
    phi = F.least(F.lit(90.0), F.greatest(F.abs(lo), F.abs(hi)))
    cos_phi = F.cos(F.radians(phi))
    ratio = F.sin(F.lit(spec.radius_km / (2 * EARTH_RADIUS_KM))) / cos_phi
    width = F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0)))) * (1 + _MARGIN) / k
    n = F.floor(F.lit(360.0) / width)
    return F.when((cos_phi <= 1e-12) | (ratio >= 1) | (n < 2 * k + 1), F.lit(1)).otherwise(n).cast("long")


def _known(cell: Column) -> Column:
    """Marks a cell as never null, as rows without coordinates have none. Joins would
    otherwise test it for null, and compute it again for that."""
    return F.coalesce(cell, F.lit(0).cast("long"))


def _band(spec: ProximitySpec, lat: Column) -> Column:
    return _known(F.floor((lat + F.lit(90.0)) / F.lit(spec.band_deg)).cast("long"))


def _lon_index(lon: Column, n: Column) -> Column:
    return _known(F.pmod(F.floor((lon + F.lit(180.0)) / (F.lit(360.0) / n)).cast("long"), n))


def _grid(df: DataFrame, prefix: str, km: float | Column) -> DataFrame:
    """`df` with its grid cell; queries once for each cell within `km`. Cells are twice as
    wide, so these are one or two in either direction."""
    spec = ProximitySpec(radius_km=2 * km)
    lat, lon = F.col(f"{prefix}lat"), F.col(f"{prefix}lon")
    df = df.filter(lat.isNotNull() & lon.isNotNull())
    if prefix != "q_":
        df = df.withColumn("band", _band(spec, lat)).withColumn("n_lon", _lon_cells(spec, F.col("band")))
        return df.withColumn("lon_idx", _lon_index(lon, F.col("n_lon"))).drop("n_lon")
    reach = F.lit(spec.band_deg / 2)
    df = df.withColumn("band", F.explode(F.sequence(_band(spec, lat - reach), _band(spec, lat + reach))))
    df = df.withColumn("n_lon", _lon_cells(spec, F.col("band")))
    reach = F.lit(180.0) / F.col("n_lon")
    cells = F.array(*[_lon_index(x, F.col("n_lon")) for x in (lon - reach, lon + reach)])
    return df.withColumn("lon_idx", F.explode(F.array_distinct(cells))).drop("n_lon")


def unit_vectors(lat: pa.ChunkedArray, lon: pa.ChunkedArray) -> np.ndarray:
    """Points given in degrees as x, y and z; half the chord between two is the root of
    the haversine of their distance."""
    lat, lon = np.radians(lat.to_numpy()), np.radians(lon.to_numpy())
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _data_cells(data: DataFrame, spec: ProximitySpec, scope_cols: list[str],
                carry_cols: list[str] | None = None) -> DataFrame:
    d = data.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *scope_cols, *(carry_cols or []),
        F.col("row_key").alias("d_rk"),
        _epoch_us(F.col("start_dt")).alias("d_ts"),
        F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"),
    )
    d = d.withColumn("band", _band(spec, F.col("d_lat"))).withColumn("n_lon", _lon_cells(spec, F.col("band")))
    return (
        d.withColumn("lon_idx", _lon_index(F.col("d_lon"), F.col("n_lon"))).drop("n_lon")
        .withColumn("tb", F.floor(F.col("d_ts") / F.lit(spec.window_us)).cast("long"))
    )


def _probes(queries: DataFrame, spec: ProximitySpec, query_keys: list[str],
            scope_cols: list[str]) -> DataFrame:
    """One row per (query, neighbouring grid cell); queries without
    coordinates produce none."""
    k = spec.cells_per_radius
    q = queries.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *[F.col(c) for c in dict.fromkeys(query_keys + scope_cols)],
        F.col("row_key").alias("q_rk"),
        _epoch_us(F.col("start_dt")).alias("q_ts"),
        F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"),
    )
    n_bands = int(math.ceil(180.0 / spec.band_deg)) + 1
    q = q.withColumn("db", F.explode(F.sequence(F.lit(-k), F.lit(k))))
    q = q.withColumn("band", _band(spec, F.col("q_lat")) + F.col("db"))
    q = q.filter((F.col("band") >= 0) & (F.col("band") < n_bands))
    q = q.withColumn("n_lon", _lon_cells(spec, F.col("band")))
    q = q.withColumn("dj", F.explode(F.sequence(F.lit(-k), F.lit(k))))
    q = q.filter((F.col("dj") == 0) | (F.col("n_lon") > 1))
    q = q.withColumn("lon_idx", F.pmod(_lon_index(F.col("q_lon"), F.col("n_lon")) + F.col("dj"), F.col("n_lon")))
    return q.withColumn("q_tb", F.floor(F.col("q_ts") / F.lit(spec.window_us)).cast("long")).drop("db", "dj")


def _earlier_and_near(spec: ProximitySpec) -> Column:
    before = (F.col("d_ts") < F.col("q_ts")) | ((F.col("d_ts") == F.col("q_ts")) & (F.col("d_rk") < F.col("q_rk")))
    in_window = F.col("q_ts") - F.col("d_ts") <= F.lit(spec.window_us)
    band = F.abs(F.col("q_lat") - F.col("d_lat")) <= F.lit(spec.band_deg * spec.cells_per_radius)  # cheaper to tell
    near = band & (haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("d_lat"), F.col("d_lon")) <= F.lit(spec.radius_km))
    return before & in_window & near


def _pair_join(probes: DataFrame, cells: DataFrame, spec: ProximitySpec, scope_cols: list[str]) -> DataFrame:
    # A query meets its own time bucket and the one before. Rows of the data, not queries, are
    # there twice for it: a query is already repeated for every cell around.
    p = probes.withColumnRenamed("q_tb", "tb")
    cells = cells.withColumn("tb", F.explode(F.array(F.col("tb"), F.col("tb") + 1)))
    place = [*scope_cols, "band", "lon_idx", "tb"]
    busy = materialise(
        cells.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("d_blocks")).filter("d_blocks > 1"))
    if not busy.isEmpty():
        p, cells = _in_blocks(p, cells, busy, place)
        place = [*place, "q_block", "d_block"]
    return p.join(cells, place).filter(_earlier_and_near(spec))


def _in_blocks(probes: DataFrame, cells: DataFrame, busy: DataFrame, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deals both sides of busy cells into blocks and repeats each side for every block
    of the other, so each pair meets once and no task has more than one block pair of
    a cell. Rows of other cells are in block 0."""
    sizes = materialise(
        probes.join(busy, place).groupBy(*place, "d_blocks").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("q_blocks")))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        n_own, n_other = (F.coalesce(f"{side}_blocks", F.lit(1)).cast("long") for side in (own, other))
        return (
            rows.join(sizes, place, "left").withColumn(f"{own}_block", F.pmod(F.xxhash64(key), n_own))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), n_other - 1))).drop("q_blocks", "d_blocks"))

    return dealt(probes, "q_rk", "q", "d"), dealt(cells, "d_rk", "d", "q")


def neighbour_pairs(queries: DataFrame, data: DataFrame, spec: ProximitySpec = ProximitySpec(),
                    query_keys: list[str] | None = None, scope_cols: list[str] | None = None,
                    data_cols: list[str] | None = None) -> DataFrame:
    """Every (query, data) pair with the data row earlier in (start_dt,
    row_key) order, at most the window before and within the radius.

    Both inputs carry row_key, start_dt, lat, lon (+ scope columns, which must
    match). Returns query_keys, scope columns, data_cols of the data row,
    earlier_key, gap_us, distance_km."""
    query_keys = query_keys or ["row_key"]
    scope_cols = scope_cols or []
    data_cols = data_cols or []
    cells = _data_cells(data, spec, scope_cols, data_cols)
    probes = _probes(queries, spec, query_keys, scope_cols)
    pairs = _pair_join(probes, cells, spec, scope_cols)
    return pairs.select(
        *dict.fromkeys(query_keys + scope_cols), *data_cols,
        F.col("d_rk").alias("earlier_key"),
        (F.col("q_ts") - F.col("d_ts")).alias("gap_us"),
        haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("d_lat"), F.col("d_lon")).alias("distance_km"),
    )


def _inside(spec: ProximitySpec) -> Column:
    """Whether the whole probed cell lies within the radius, from a bound on the distance
    of its farthest point. A cell that only just does may count as crossing the circle."""
    h, w = F.lit(spec.band_deg), F.lit(360.0) / F.col("n_lon")
    lat, lon = (F.col("band") + 0.5) * h - 90, (F.col("lon_idx") + 0.5) * w - 180  # its centre
    # Haversine with sin(x) <= x, and the cosine of the latitude closest to the equator.
    d_lat = F.radians(F.abs(F.col("q_lat") - lat) + h / 2) / 2
    d_lon = F.radians(F.abs(F.pmod(F.col("q_lon") - lon + 180, F.lit(360.0)) - 180) + w / 2) / 2
    widest = F.cos(F.radians(F.greatest(F.lit(0.0), F.abs(lat) - h / 2)))
    limit = math.sin((spec.radius_km - 1e-9) / (2 * EARTH_RADIUS_KM)) ** 2
    return F.pow(d_lat, 2) + F.cos(F.radians("q_lat")) * widest * F.pow(d_lon, 2) <= F.lit(limit)


def _counts_of_timelines(queries: DataFrame, data: DataFrame, spec: ProximitySpec,
                         query_keys: list[str], scope_cols: list[str]) -> DataFrame:
    """`n`, the earlier neighbours of each query that has any. A crowded cell costs a sort
    instead of all its pairs."""
    keys = list(dict.fromkeys(query_keys + scope_cols))
    cells = _data_cells(data, spec, scope_cols)
    probes = _probes(queries, spec, query_keys, scope_cols)
    probes = probes.withColumn(
        "full", (F.col("n_lon") > 1) & _inside(spec))

    # Cells crossing the circle: exact pairs.
    partial = _pair_join(probes.filter(~F.col("full")), cells, spec, scope_cols)
    partial_counts = partial.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    # Cells inside the circle: rank of the query in the cell's timeline. Each
    # marker carries its query's keys, so no join back is needed.
    full = probes.filter("full").withColumn("qk", F.struct(*keys))
    part_cols = [*scope_cols, "band", "lon_idx", "tb"]
    qk_type = full.schema["qk"].dataType
    data_rows = cells.select(
        *part_cols, F.col("d_ts").alias("t"), F.lit(1).alias("sub"), F.col("d_rk").alias("rk"),
        F.lit(1).alias("is_data"), F.lit(None).cast(qk_type).alias("qk"), F.lit(None).cast("int").alias("side"))
    # A: same bucket, strictly earlier in (start, row_key) order.
    marks_a = full.select(
        *part_cols[:-1], F.col("q_tb").alias("tb"), F.col("q_ts").alias("t"), F.lit(1).alias("sub"),
        F.col("q_rk").alias("rk"), F.lit(0).alias("is_data"), "qk", F.lit(0).alias("side"))
    # B: previous bucket, started at or after (start - window).
    marks_b = full.select(
        *part_cols[:-1], (F.col("q_tb") - 1).alias("tb"), (F.col("q_ts") - spec.window_us).alias("t"),
        F.lit(0).alias("sub"), F.lit("").alias("rk"), F.lit(0).alias("is_data"), "qk", F.lit(1).alias("side"))
    timeline = data_rows.unionByName(marks_a).unionByName(marks_b)
    order = Window.partitionBy(*part_cols).orderBy("t", "sub", "rk", "is_data").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    full_counts = (
        timeline.withColumn("before", F.sum("is_data").over(order))
        .withColumn("total", F.sum("is_data").over(Window.partitionBy(*part_cols)))
        .filter(F.col("is_data") == 0)
        .select("qk", F.when(F.col("side") == 0, F.col("before"))
                .otherwise(F.col("total") - F.col("before")).alias("n"))
        .groupBy("qk").agg(F.sum("n").alias("n"))
        .select(*[F.col("qk")[c].alias(c) for c in keys], "n")
    )
    return partial_counts.unionByName(full_counts).groupBy(*keys).agg(F.sum("n").alias("n"))


def _count_in_groups(limit: float, window_us: int, keys: list[str]):
    """Counts the earlier neighbours of each query within its group of rows."""
    def count(asked: pa.Table, offered: pa.Table) -> pa.Table:
        asked, offered = asked.sort_by("group"), offered.sort_by("group")
        (q_at, q_ts, q_rk), (d_at, d_ts, d_rk) = (
            (unit_vectors(t["lat"], t["lon"]), t["ts"].to_numpy(), t["rk"].to_numpy()) for t in (asked, offered))
        n = np.zeros(len(asked), "int64")
        groups, first = np.unique(asked["group"].to_numpy(), return_index=True)
        bounds = [np.searchsorted(offered["group"].to_numpy(), groups, side) for side in ("left", "right")]
        for lo, hi, d_lo, d_hi in zip(first, np.append(first[1:], len(n)), *bounds):
            step = max(1, PAIRS_AT_ONCE // max(1, d_hi - d_lo))
            for at in range(lo, hi if d_hi > d_lo else lo, step):
                rows, cols = slice(at, min(at + step, hi)), slice(d_lo, d_hi)
                near = sum(np.subtract.outer(x[rows], y[cols]) ** 2 for x, y in zip(q_at, d_at)) <= 4 * limit
                gap = np.subtract.outer(q_ts[rows], d_ts[cols])
                n[rows] += (near & (gap > 0) & (gap <= window_us)).sum(axis=1)
                i, j = np.nonzero(near & (gap == 0))  # at the same time the key decides
                n[rows] += np.bincount(i[(d_rk[cols][j] < q_rk[rows][i]).astype(bool)], minlength=rows.stop - at)
        return asked.select(keys).append_column("n", pa.array(n)).filter(pa.array(n > 0))

    return count


def count_earlier_neighbours(queries: DataFrame, data: DataFrame,
                             spec: ProximitySpec = ProximitySpec(cells_per_radius=2),
                             query_keys: list[str] | None = None,
                             scope_cols: list[str] | None = None,
                             out_col: str = "concurrent_events") -> DataFrame:
    """For every query row: the number of data rows earlier in (start_dt,
    row_key) order, at most the window before it and within the radius.
    Queries without coordinates get 0. Returns query_keys + out_col."""
    query_keys = query_keys or ["row_key"]
    scope_cols = scope_cols or []
    keys = list(dict.fromkeys(query_keys + scope_cols))
    place = [*scope_cols, "tb", "band", "lon_idx"]

    def cells(rows: DataFrame, prefix: str, *more: str) -> DataFrame:
        rows = rows.select(
            *dict.fromkeys([*more, *scope_cols]), F.col("row_key").alias("rk"), _epoch_us(F.col("start_dt")).alias("ts"),
            *[F.col(c).alias(prefix + c) for c in ("lat", "lon")])
        return _grid(rows, prefix, spec.radius_km).withColumn("tb", F.floor(F.col("ts") / F.lit(spec.window_us)).cast("long"))

    asked, offered = cells(queries, "q_", *query_keys), cells(data, "d_")
    crowded = materialise(offered.groupBy(*place).count().filter(F.col("count") > CROWDED).drop("count"))
    counts = None
    if not crowded.isEmpty():
        both = crowded.unionByName(crowded.withColumn("tb", F.col("tb") + 1)).distinct()
        there = materialise(asked.join(F.broadcast(both), place, "left_semi").select(*keys).distinct())
        counts = _counts_of_timelines(queries.join(there, keys, "left_semi"), data, spec, query_keys, scope_cols)
        asked = asked.join(there, keys, "left_anti")
        offered = offered.join(F.broadcast(crowded), place, "left_anti")
    offered = offered.withColumn("tb", F.explode(F.array(F.col("tb"), F.col("tb") + 1)))
    parts = PARTS * int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def side(rows: DataFrame, prefix: str, *more: str) -> DataFrame:
        return rows.select(
            *[F.col(c).alias(f"key_{c}") for c in more], F.xxhash64(*place).alias("group"), "rk", "ts",
            *[F.col(prefix + c).alias(c) for c in ("lat", "lon")]).groupBy(F.pmod("group", F.lit(parts)).alias("part"))

    types = {f.name: f.dataType.simpleString() for f in queries.schema}
    limit = math.sin(spec.radius_km / (2 * EARTH_RADIUS_KM)) ** 2
    near = side(asked, "q_", *keys).cogroup(side(offered, "d_")).applyInArrow(
        _count_in_groups(limit, spec.window_us, [f"key_{c}" for c in keys]),
        ", ".join([*[f"`key_{c}` {types[c]}" for c in keys], "n long"])).withColumnsRenamed({f"key_{c}": c for c in keys})
    counts = (near if counts is None else near.unionByName(counts)).groupBy(*keys).agg(F.sum("n").alias("n"))
    return (
        queries.select(*keys).join(counts, keys, "left")
        .select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias(out_col))
    )
