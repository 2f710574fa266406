"""Structured Streaming jobs over arriving fetches and raw responses.

Readings arrive as files, one fetch at a time. Every job here gives the same
final result whatever the micro-batch boundaries are, writes each micro-batch
idempotently (keyed by its batch id), and resumes from its checkpoint after a
stop without loss or duplicates.
"""
