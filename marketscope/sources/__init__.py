"""Reading raw archives, external databases and storing result tables."""

from marketscope.sources.raw import load, read_raw_table
from marketscope.sources.store import read_mart, write_mart

__all__ = ["load", "read_raw_table", "read_mart", "write_mart"]
