"""Streaming: keeping the monthly mismatch series current as rows arrive."""
