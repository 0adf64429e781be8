"""Structured Streaming versions of the ingest, feature, assignment and serving jobs.

Each job takes a streaming DataFrame, a sink folder and a checkpoint folder.
Progress lives in the checkpoint, and every micro-batch writes under its own
batch id, in a folder for each attempt, so a restarted query resumes without losing or
repeating a row and ends with the same table as the batch job.
"""
