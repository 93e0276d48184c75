"""Structured Streaming versions of the record and page jobs.

Sources are read as file streams in arrival (file) order; every query keeps
its progress in a checkpoint folder, so a restarted query resumes where it
stopped and its sink holds each result exactly once.
"""
