"""Named sea areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions import Box


def area_box(areas: DataFrame, area_id: int) -> Box | None:
    """The box of one area, or None when the id is unknown.

    Only the one parameter row is fetched, so the box becomes literals in the
    filter that uses it and can be pushed down to the scan.
    """
    row = (areas.filter(F.col("area_id") == F.lit(area_id))
           .select("lat_min", "lat_max", "lon_min", "lon_max").first())
    if row is None:
        return None
    return Box(row["lat_min"], row["lat_max"], row["lon_min"], row["lon_max"])
