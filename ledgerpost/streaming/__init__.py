"""Streaming jobs. Each incrementally updates a stored table or an outbox and resumes from its checkpoint.

By default a job processes the input that arrived since its last run and returns the resulting state. With
``Settings.follow_every`` it keeps running and polls for new input at that interval.
"""
