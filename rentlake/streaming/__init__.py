"""Incremental jobs: bronze ingest, staged upserts, bridge appends and the refresh cycle."""
