"""Incremental ingestion of workbook listings with Structured Streaming."""
