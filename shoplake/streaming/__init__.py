"""Structured Streaming jobs: landing keyed records, incremental validation,
running reports and de-duplication, all checkpointed so that a restart
neither loses nor repeats work."""
