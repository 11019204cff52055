"""A market-data store and its batch and streaming jobs on PySpark."""

from quotelake.schema import BARS, TICKS
from quotelake.store import MarketStore, MarketTable

__all__ = ["BARS", "TICKS", "MarketStore", "MarketTable"]
