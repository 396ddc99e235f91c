"""Zone names that appear in record dates, with their offset from UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone table as (zone_name, utc_offset_minutes); names compare case-sensitively."""
    return zones.select(F.col("zone_name"), F.col("utc_offset_minutes").cast("int"))
