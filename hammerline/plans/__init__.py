"""End-to-end jobs: discovery, ingest, transform, daily runs and backfills."""
