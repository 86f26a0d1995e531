"""Case status history and timing metrics, derived from the change feed."""
