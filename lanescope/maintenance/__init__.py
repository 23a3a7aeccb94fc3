"""Jobs that ingest deliveries and keep stored tables up to date. Each is safe to interrupt and rerun."""
