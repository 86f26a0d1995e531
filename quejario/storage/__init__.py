"""Parquet and scratch table writers. Paths can be any URI supported by the cluster's Hadoop."""
