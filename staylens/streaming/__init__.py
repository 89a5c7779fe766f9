"""Incremental maintenance of panel inputs while source rows arrive as a stream."""
