"""Structured Streaming jobs whose results are independent of batch sizes and restarts."""
