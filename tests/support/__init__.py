"""Shared test utilities: data builders, brute-force reference implementations and assertion helpers."""
