"""Structured Streaming jobs that incrementally update imports, audits and marts."""
