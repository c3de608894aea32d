"""Fleet statistics over the stored position table (dashboard data).

Every statistic is an aggregation that Spark combines partially on the map side,
so skewed vessels or cells never gather in one task. Results that must be one
record (the dashboard) fold one-row aggregates together with a union and a
single ``first(ignorenulls)`` aggregate instead of a join of single rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions import (bucket_label, floor_cell, parse_canonical_time, parse_report_time,
                               report_date, truncated_cell)
from seawake.operators.fleet import latest_positions


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves away from zero."""
    return F.round(x, places)


def vessel_count_by_type(tracking: DataFrame) -> DataFrame:
    """Distinct vessels per stored category over all history (a vessel may count twice)."""
    return tracking.groupBy("ship_category").agg(F.count_distinct("mmsi").alias("vessels"))


def avg_speed_by_type(tracking: DataFrame) -> DataFrame:
    """Mean speed per category, weighted by report; categories without speeds are absent."""
    return (tracking.filter(F.col("sog").isNotNull()).groupBy("ship_category")
            .agg(round_half_away(F.avg("sog")).alias("avg_speed")))


def overall_stats(tracking: DataFrame) -> DataFrame:
    """Distinct vessels (all are active) and overall mean speed; empty gives 0 and null."""
    return tracking.agg(F.count_distinct("mmsi").alias("total_active_ships"),
                        round_half_away(F.avg("sog")).alias("average_speed_overall"))


def grid_cells(df: DataFrame, cell: int = 2) -> DataFrame:
    return (df.withColumn("lat_min", truncated_cell(F.col("latitude"), cell))
            .withColumn("lon_min", truncated_cell(F.col("longitude"), cell)))


def density_grid(tracking: DataFrame, cell: int = 2) -> DataFrame:
    """Vessels per grid cell by their latest stored rows; empty cells are absent."""
    cells = grid_cells(latest_positions(tracking), cell)
    return (cells.groupBy("lat_min", "lon_min").agg(F.count(F.lit(1)).alias("count"))
            .select("lat_min", (F.col("lat_min") + cell).alias("lat_max"),
                    "lon_min", (F.col("lon_min") + cell).alias("lon_max"), "count"))


def category_density_grid(tracking: DataFrame, cell: int = 2) -> DataFrame:
    """Latest rows per category and grid cell."""
    cells = grid_cells(latest_positions(tracking), cell)
    return cells.groupBy("ship_category", "lat_min", "lon_min").agg(F.count(F.lit(1)).alias("count"))


def traffic_trend(tracking: DataFrame, minutes: int = 10) -> DataFrame:
    """Stored reports per time bucket, labelled as the dashboard shows them, by label."""
    return (tracking.groupBy(bucket_label(F.col("timestamp"), minutes).alias("time"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("time"))


def density_heatmap(tracking: DataFrame, cell: float = 0.5) -> DataFrame:
    """Reports per fine cell with weight relative to the busiest cell.

    The cell table is bounded by the number of cells on the globe, so the global
    maximum is taken with an unpartitioned window over it.
    """
    cells = (tracking.groupBy(floor_cell(F.col("latitude"), cell).alias("lat_min"),
                              floor_cell(F.col("longitude"), cell).alias("lon_min"))
             .agg(F.count(F.lit(1)).alias("reports")))
    busiest = F.max("reports").over(Window.partitionBy())
    return cells.withColumn("weight", F.col("reports") / busiest)


def _fold_one_row(parts: Sequence[DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Combine one-row frames that each fill some of ``columns`` into one row."""
    padded = []
    for part in parts:
        padded.append(part.select(*[
            (F.col(name) if name in part.columns else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in columns]))
    union = padded[0]
    for other in padded[1:]:
        union = union.unionByName(other)
    return union.agg(*[F.first(name, ignorenulls=True).alias(name) for name, _ in columns])


DASHBOARD_COLUMNS = [
    ("total_active_ships", "bigint"),
    ("average_speed_overall", "double"),
    ("vessel_count_by_type", "map<string,bigint>"),
    ("avg_speed_by_type", "map<string,double>"),
    ("density_grid", "array<struct<lat_min:int,lat_max:int,lon_min:int,lon_max:int,count:bigint>>"),
    ("traffic_trend", "array<struct<time:string,count:bigint>>"),
]


def dashboard_stats(tracking: DataFrame) -> DataFrame:
    """One record of fleet statistics: totals, per-category maps, grid and trend arrays.

    The five parts read the same DataFrame; pass a checkpointed or cached table so
    they also read the same table state. Each nested value is bounded by the number
    of categories, grid cells or time buckets, not by the number of reports.
    """
    overall = overall_stats(tracking).withColumn(
        "total_active_ships", F.coalesce(F.col("total_active_ships"), F.lit(0)))
    counts = vessel_count_by_type(tracking).agg(
        F.map_from_entries(F.collect_list(F.struct("ship_category", "vessels")))
        .alias("vessel_count_by_type"))
    speeds = avg_speed_by_type(tracking).agg(
        F.map_from_entries(F.collect_list(F.struct("ship_category", "avg_speed")))
        .alias("avg_speed_by_type"))
    grid = density_grid(tracking).agg(
        F.collect_list(F.struct("lat_min", "lat_max", "lon_min", "lon_max", "count"))
        .alias("density_grid"))
    trend = traffic_trend(tracking).agg(
        F.sort_array(F.collect_list(F.struct("time", "count"))).alias("traffic_trend"))
    return _fold_one_row([overall, counts, speeds, grid, trend], DASHBOARD_COLUMNS)


def top_vessels_by_reports(tracking: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` vessels with most reports per category (ties by smaller id).

    The ``rank <= k`` filter over ``row_number`` lets Spark cut each partition to
    ``k`` rows per category before the window shuffle.
    """
    per_vessel = tracking.groupBy("ship_category", "mmsi").agg(F.count(F.lit(1)).alias("reports"))
    order = Window.partitionBy("ship_category").orderBy(F.desc("reports"), "mmsi")
    return (per_vessel.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("ship_category", "rank", "mmsi", "reports"))


def rows_in_areas(tracking: DataFrame, areas: DataFrame, cell: float = 5.0) -> DataFrame:
    """Every row once for each area that holds it, with ``area_id`` and ``area_name``.

    Areas are spread over the ``cell``-degree grid cells they cover and rows join on their own
    cell, so a row is compared only with areas nearby, however many there are. The exact box,
    edges inclusive, decides.
    """
    place = lambda degrees: F.floor(F.col(degrees) / cell)
    covered = lambda low, high: F.explode(F.sequence(place(low), place(high)))
    boxes = (areas.where("lat_min <= lat_max AND lon_min <= lon_max")
             .select("area_id", "area_name", "lat_min", "lat_max", "lon_min", "lon_max",
                     covered("lat_min", "lat_max").alias("_row"))
             .withColumn("_column", covered("lon_min", "lon_max")))
    placed = tracking.withColumns({"_row": place("latitude"), "_column": place("longitude")})
    return placed.join(boxes, ["_row", "_column"]).where(
        F.col("latitude").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("longitude").between(F.col("lon_min"), F.col("lon_max"))).select(*tracking.columns, "area_id", "area_name")


def area_dwell_time(tracking: DataFrame, areas: DataFrame) -> DataFrame:
    """Per vessel and area entered: reports inside, first and last time there, and the seconds between.

    Dates are read day first; rows without a readable time are left out.
    """
    timed = (tracking.select("mmsi", "latitude", "longitude", parse_report_time(F.col("timestamp"), True).alias("time"))
             .where(F.col("time").isNotNull()))
    spent = F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))
    return rows_in_areas(timed, areas).groupBy("mmsi", "area_id", "area_name").agg(
        F.count("*").alias("reports"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        spent.alias("dwell_seconds"))


def vessel_track_gaps(tracking: DataFrame, min_gap_seconds: int = 86_400) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` between a vessel's consecutive reports.

    Dates are read day first; rows without a readable time are left out, and of several rows
    at one time the one with the greatest id gives the position. No gap fits between two
    reports of one period of that length, so only each period's first and last report are
    compared, which keeps a busy vessel's rows out of one window.
    """
    time = parse_report_time(F.col("timestamp"), True)
    timed = tracking.select("mmsi", "id", "latitude", "longitude", time.alias("time")).where(F.col("time").isNotNull())
    periods = timed.groupBy("mmsi", F.floor(F.unix_seconds("time") / min_gap_seconds).alias("period")).agg(
        F.min(F.struct("time", (-F.col("id")).alias("order"), "latitude", "longitude")).alias("opening"),
        F.max(F.struct("time", "id", "latitude", "longitude")).alias("closing"))
    before = F.lag("closing").over(Window.partitionBy("mmsi").orderBy("period"))
    gap = F.unix_seconds("opening.time") - F.unix_seconds("before.time")
    return (periods.withColumn("before", before).withColumn("gap_seconds", gap).where(F.col("gap_seconds") > min_gap_seconds)
            .select("mmsi", F.col("before.time").alias("gap_start"), F.col("opening.time").alias("gap_end"), "gap_seconds",
                    F.col("before.latitude").alias("start_latitude"), F.col("before.longitude").alias("start_longitude"),
                    F.col("opening.latitude").alias("end_latitude"), F.col("opening.longitude").alias("end_longitude")))


def reports_per_area(tracking: DataFrame, areas: DataFrame) -> DataFrame:
    """Reports and distinct vessels inside each named area; overlapping areas each count.

    Every area appears, with zeros when empty.
    """
    inside = rows_in_areas(tracking.select("mmsi", "latitude", "longitude"), areas)
    counts = inside.groupBy("area_id").agg(F.count(F.lit(1)).alias("reports"),
                                           F.count_distinct("mmsi").alias("vessels"))
    return (areas.select("area_id", "area_name").join(counts, "area_id", "left")
            .select("area_id", "area_name",
                    F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    F.coalesce("vessels", F.lit(0)).cast("bigint").alias("vessels")))


def rows_per_report_date(tracking: DataFrame) -> DataFrame:
    """Rows and distinct vessels per partition date, null included."""
    return (tracking.groupBy(report_date(F.col("timestamp")).alias("report_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("mmsi").alias("vessels")))


def _valid_times(tracking: DataFrame) -> DataFrame:
    return (tracking.withColumn("_time", parse_canonical_time(F.col("timestamp")))
            .filter(F.col("_time").isNotNull()))


def vessel_daily_summary(tracking: DataFrame) -> DataFrame:
    """Per vessel and day: reports, first and last time text, mean speed (unrounded)."""
    return (_valid_times(tracking).groupBy("mmsi", F.to_date("_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("reports"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"), F.avg("sog").alias("mean_sog")))


def hourly_cell_traffic(tracking: DataFrame, cell: int = 2) -> DataFrame:
    """Reports and distinct vessels per hour and grid cell over all stored rows."""
    cells = grid_cells(_valid_times(tracking), cell)
    return (cells.groupBy(F.date_trunc("hour", "_time").alias("hour"), "lat_min", "lon_min")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("mmsi").alias("vessels")))


def approx_vessels_by_type(tracking: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vessels per category (about ``rsd`` relative error)."""
    return tracking.groupBy("ship_category").agg(
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("vessels_estimate"))


def approx_vessels_per_cell(tracking: DataFrame, cell: int = 2, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vessels per grid cell over all stored rows."""
    return grid_cells(tracking, cell).groupBy("lat_min", "lon_min").agg(
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("vessels_estimate"))


def approx_vessels_per_bucket(tracking: DataFrame, minutes: int = 10, lg_size: int = 13) -> DataFrame:
    """Estimated distinct vessels per dashboard time bucket, null label included.

    The sketch keeps small counts nearly exact; ``2 ** lg_size`` registers bound its error
    for large ones to about 1%.
    """
    return tracking.groupBy(bucket_label(F.col("timestamp"), minutes).alias("time")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("mmsi", F.lit(lg_size))), F.lit(0)).cast("double").alias("vessels_estimate"))


def approx_speed_quantiles_by_type(tracking: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per category (values that occur)."""
    q = F.percentile_approx("sog", [0.5, 0.9, 0.99], accuracy)
    return (tracking.filter(F.col("sog").isNotNull()).groupBy("ship_category").agg(q.alias("_q"))
            .select("ship_category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))

