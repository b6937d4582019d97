"""Batch jobs. Each takes a session, a source and settings, writes its outputs and returns its result."""
