"""Helpers for ``event_type``, which devices send with inconsistent casing and extra spaces."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, trim


def normalize_event_type() -> Column:
    """Trim and lowercase ``event_type`` (Unicode-aware), using ``unknown`` if null or blank."""
    return coalesce(lower(nullif(trim("event_type"), lit(""))), lit("unknown"))


def is_event_type(name: str) -> Column:
    """Check whether ``event_type`` equals ``name``, ignoring surrounding spaces and ASCII case."""
    return col("event_type").rlike(rf"(?i)\A *{re.escape(name)} *\z")
