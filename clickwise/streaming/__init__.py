"""Structured Streaming jobs: settled window counts, the report stream, log intake and stream de-duplication."""
