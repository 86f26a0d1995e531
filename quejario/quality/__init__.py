"""Data quality audits, profiling, comparisons and repairs for extracts and the warehouse."""
