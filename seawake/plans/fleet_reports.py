"""Jobs over the stored position table (``ais_tracking``) and its lookup tables.

These answer the fleet map, the vessel track, the dashboard and the integrity
checks. The stored ``timestamp`` is text; latest rows, tracks and keys compare it
as text, exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.operators import fleet, quality, stats
from seawake.schemas import TRACKING_COLUMNS
from seawake.sources.tables import read_table

BUSIEST_VESSEL = 770104217


def _tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ais_tracking")


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's latest stored row or rows (ties on the greatest time text all return)."""
    return fleet.latest_positions(_tracking(spark, tables_dir)).select(*TRACKING_COLUMNS)


def filter_mmsi(spark: SparkSession, tables_dir: str, mmsi: int = BUSIEST_VESSEL) -> DataFrame:
    """All stored rows of one vessel."""
    return fleet.filter_mmsi(_tracking(spark, tables_dir), mmsi).select(*TRACKING_COLUMNS)


def filter_category(spark: SparkSession, tables_dir: str, category: str = "tanker") -> DataFrame:
    """Stored rows of one category, case-insensitively."""
    return fleet.filter_category(_tracking(spark, tables_dir), category) \
        .select("id", "mmsi", "ship_category")


def filter_categories(spark: SparkSession, tables_dir: str,
                      categories: Sequence[str] = ("Cargo", "tanker")) -> DataFrame:
    """Stored rows of any ticked category, as the map's checkboxes select."""
    return fleet.filter_categories(_tracking(spark, tables_dir), categories) \
        .select("id", "mmsi", "ship_category")


def active_ships(spark: SparkSession, tables_dir: str, category: str | None = None,
                 mmsi: int | None = None) -> DataFrame:
    """Latest position of every vessel, optionally filtered, sorted by name (nulls first)."""
    return fleet.active_ships(_tracking(spark, tables_dir), category, mmsi)


def search_vessels(spark: SparkSession, tables_dir: str, text: str = "pilot") -> DataFrame:
    """Active vessels whose name or id contains the search text."""
    return fleet.search_vessels(fleet.active_ships(_tracking(spark, tables_dir)), text)


def ship_history(spark: SparkSession, tables_dir: str, mmsi: int = BUSIEST_VESSEL) -> DataFrame:
    """Whole stored track of one vessel in time order; an unknown vessel raises."""
    return fleet.ship_history(_tracking(spark, tables_dir), mmsi)


def vessel_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which watch-listed vessel ids the stored table knows."""
    return fleet.vessel_exists(read_table(spark, tables_dir, "vessel_watchlist"),
                               _tracking(spark, tables_dir))


def watchlist_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored position of every watch-listed vessel, unknown ids marked."""
    latest = fleet.latest_positions(_tracking(spark, tables_dir))
    return fleet.watchlist_positions(read_table(spark, tables_dir, "vessel_watchlist"), latest)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A small repeatable sample of stored rows for a visual check."""
    return fleet.sample_rows(_tracking(spark, tables_dir), n)


def tracking_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored rows, repeated keys and defective rows included."""
    return _tracking(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


def vessel_count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vessels per stored category over all history."""
    return stats.vessel_count_by_type(_tracking(spark, tables_dir))


def avg_speed_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per stored category to two decimals."""
    return stats.avg_speed_by_type(_tracking(spark, tables_dir))


def overall_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vessels and overall mean speed."""
    return stats.overall_stats(_tracking(spark, tables_dir))


def density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels per two-degree cell by latest stored positions."""
    return stats.density_grid(_tracking(spark, tables_dir))


def category_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels per two-degree cell and category by latest stored positions."""
    return stats.category_density_grid(_tracking(spark, tables_dir))


def traffic_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports per ten-minute bucket with dashboard labels."""
    return stats.traffic_trend(_tracking(spark, tables_dir))


def density_heatmap(spark: SparkSession, tables_dir: str, cell: float = 0.5) -> DataFrame:
    """Report density on a fine grid, weighted relative to the busiest cell."""
    return stats.density_heatmap(_tracking(spark, tables_dir), cell)


def dashboard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record of fleet statistics for the dashboard."""
    return stats.dashboard_stats(_tracking(spark, tables_dir))


def top_vessels_by_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three vessels with most stored reports in each category."""
    return stats.top_vessels_by_reports(_tracking(spark, tables_dir), 3)


def reports_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports and distinct vessels inside each named sea area."""
    return stats.reports_per_area(_tracking(spark, tables_dir), read_table(spark, tables_dir, "sea_areas"))


def rows_per_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and vessels per report date."""
    return stats.rows_per_report_date(_tracking(spark, tables_dir))


def vessel_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and day: reports, first and last time, mean speed."""
    return stats.vessel_daily_summary(_tracking(spark, tables_dir))


def hourly_cell_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports and distinct vessels per hour and two-degree cell."""
    return stats.hourly_cell_traffic(_tracking(spark, tables_dir))


def approx_vessels_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vessels per stored category."""
    return stats.approx_vessels_by_type(_tracking(spark, tables_dir))


def approx_vessels_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vessels per two-degree cell over all history."""
    return stats.approx_vessels_per_cell(_tracking(spark, tables_dir))


def approx_vessels_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vessels per ten-minute bucket."""
    return stats.approx_vessels_per_bucket(_tracking(spark, tables_dir))


def approx_speed_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per category."""
    return stats.approx_speed_quantiles_by_type(_tracking(spark, tables_dir))


def check_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows outside the default box."""
    return quality.check_bounds(_tracking(spark, tables_dir))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one stored row."""
    return quality.check_unique_key(_tracking(spark, tables_dir))


def check_time_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose time text is not canonical."""
    return quality.check_time_format(_tracking(spark, tables_dir))


def check_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored categories and whether each is allowed."""
    return quality.check_categories(_tracking(spark, tables_dir))


def verify_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All integrity checks on the stored table."""
    return quality.verify_tracking(_tracking(spark, tables_dir))


def area_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between each vessel's first and last stored report inside each named sea area."""
    return stats.area_dwell_time(_tracking(spark, tables_dir), read_table(spark, tables_dir, "sea_areas"))


def vessel_track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than a day between consecutive stored reports of a vessel."""
    return stats.vessel_track_gaps(_tracking(spark, tables_dir))
