"""Structured Streaming forms of the operators.

Jobs take a streaming DataFrame (files landing in a folder, a Kafka topic, ...)
and paths for output and checkpoint, and return a started query or a
``DataStreamWriter``. Results are written so that a micro-batch replayed after
a restart leaves them unchanged.
"""
