"""Structured Streaming sources and jobs built from the same operators."""
