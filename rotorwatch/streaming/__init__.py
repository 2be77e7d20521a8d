"""Structured Streaming versions of ingest, scoring, alerting and monitoring.

Each job takes a streaming DataFrame and one folder for its checkpoint and tables. When restarted with the same folder,
it resumes without losing or duplicating rows. No job uses a watermark, so late rows are never dropped.
"""
