"""Pipelines that orchestrate multiple Spark jobs and writes: ingestion, sync and export."""
