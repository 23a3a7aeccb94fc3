"""Readers and writers for input tables, raw CSV deliveries, reports and stored tables."""
