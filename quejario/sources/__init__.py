"""Complaint data sources and storage: CSV files, input tables, the warehouse and its catalog."""
