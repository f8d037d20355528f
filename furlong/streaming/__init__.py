"""Structured Streaming jobs that keep the racing tables current as rows land."""
