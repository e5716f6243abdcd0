"""Structured Streaming versions of the task, flow-state, staging and serving jobs."""
