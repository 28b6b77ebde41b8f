"""Readers and writers for Parquet folders, stores, CSV deliveries and scratch space."""
