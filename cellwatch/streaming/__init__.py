"""Structured Streaming versions of the live KPIs, alerts, incidents and ingest."""
