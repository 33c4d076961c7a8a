"""Batch jobs that connect operators to sinks and take their output paths as arguments."""
