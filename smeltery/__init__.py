"""Incremental sales analytics on PySpark, from raw data through the bronze, silver and gold layers."""

from smeltery.plans.lake import Lake
from smeltery.settings import Settings

__all__ = ["Lake", "Settings"]
