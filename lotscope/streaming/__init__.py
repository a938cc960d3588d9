"""Structured Streaming jobs: cards from arriving pages, continuous ingest,
and live crawl-log totals and job progress.

Each job reads its input as a file stream with an explicit schema, keeps a
checkpoint, and runs with ``trigger(availableNow=True)`` by default, so a
scheduled run processes everything that arrived since the last one and a
restart resumes from the checkpoint without losing or repeating input.
"""
