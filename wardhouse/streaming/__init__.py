"""Structured Streaming versions of the loads: continuous landing, latest versions,
late-data-aware daily counts, CSV ingestion, snapshot-driven dimensions and
cross-batch deduplication. Every query checkpoints its progress, so a restart loses
no row and writes none twice."""
