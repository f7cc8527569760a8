"""Batch jobs that connect operators to their sinks. Each job can be rerun after a failure."""
