"""Incremental loading of a dimensional warehouse on Apache Spark."""
