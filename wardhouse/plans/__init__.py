"""Logical plans of the warehouse layers: bronze selection, silver projection, type-2
dimensions, facts, the daily mart, and the set-based gold build."""
