"""Streaming and incremental maintenance of warehouse totals."""
