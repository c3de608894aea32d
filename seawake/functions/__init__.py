"""Column expressions: time parsing, type codes, boxes and grid cells."""

from seawake.functions.codes import ship_category
from seawake.functions.geo import DEFAULT_BOX, Box, floor_cell, truncated_cell
from seawake.functions.timeparse import (bucket_label, format_report_time, is_canonical_time,
                                         parse_canonical_time, parse_report_time, report_date)
from seawake.functions.values import first_truthy

__all__ = ["Box", "DEFAULT_BOX", "bucket_label", "first_truthy", "floor_cell",
           "format_report_time", "is_canonical_time", "parse_canonical_time",
           "parse_report_time", "report_date", "ship_category", "truncated_cell"]
