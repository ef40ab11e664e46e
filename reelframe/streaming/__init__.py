"""Incrementally maintained aggregates over catalogue files arriving as a stream."""
