"""Reusable DataFrame operators: snapshots, quantiles, ranking, calendars, exploration."""
