"""Structured Streaming services. Each resumes from its checkpoint without data loss or duplicates."""
