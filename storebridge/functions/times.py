"""Wall-clock time handling for timestamps written without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_local_iso(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` as timestamp_ntz; other or impossible values give null."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))


def local_to_utc(local: Column, zone: str) -> Column:
    """Take a wall-clock time in ``zone`` and return the same instant as UTC wall-clock time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
