"""End-to-end jobs: ingestion, warehouse refresh and rebuild, landing and publishing."""
