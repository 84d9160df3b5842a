"""Sinks other than topics: keyed tables, dimension tables, SQL databases and the console."""
