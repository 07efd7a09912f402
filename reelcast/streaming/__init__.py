"""Structured Streaming jobs that share their transformation logic with the batch jobs."""
