"""Small value helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_truthy(preferred: Column, fallback: Column) -> Column:
    """``preferred`` unless it is null or zero, else ``fallback``.

    Receivers fill header fields with 0 when they lack the value, so a header 0
    falls back to the message body; a 0 in the body is kept, and NaN is not zero.
    """
    return F.when(preferred.isNull() | (preferred == 0), fallback).otherwise(preferred)
