"""Readers and writers for tables, CSV files, dataset splits and stored results."""
