"""Risk analytics for employee access logs, on Apache Spark."""
