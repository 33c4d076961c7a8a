"""Sinks that write their output atomically."""
