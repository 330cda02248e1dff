"""Readers and writers: table folders, listing CSV files, feeds, models and metrics."""
