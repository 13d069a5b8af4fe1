"""Data sources and sinks: input tables, CSV downloads and output tables."""
