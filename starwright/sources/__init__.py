"""Feeds, extract parsing and warehouse storage."""

from starwright.sources.feeds import FEEDS, FEED_BY_FILE, Feed, feed
from starwright.sources.bronze import read_bronze, read_bronze_tables, read_csv_feed
from starwright.sources.warehouse import Warehouse

__all__ = [
    "FEEDS",
    "FEED_BY_FILE",
    "Feed",
    "Warehouse",
    "feed",
    "read_bronze",
    "read_bronze_tables",
    "read_csv_feed",
]
