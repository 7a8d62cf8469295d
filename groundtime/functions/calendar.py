"""Cyclic encodings of clock parts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cyclic_pair(value: Column, period: int) -> tuple[Column, Column]:
    """``sin(2 pi v / P) + 1`` and ``cos(2 pi v / P) + 1``: nearby clock values stay close."""
    angle = value * F.lit(2 * math.pi / period)
    return F.sin(angle) + F.lit(1.0), F.cos(angle) + F.lit(1.0)
