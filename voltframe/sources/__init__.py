"""Readers: stored tables, HTML statistics pages and CSV export contents."""

from voltframe.sources.tables import read_table, records, distinct_records, plant_list

__all__ = ["read_table", "records", "distinct_records", "plant_list"]
