"""Structured Streaming jobs: the request and callback feeds processed as
they arrive, with checkpoints so that a restarted query resumes where it
stopped, neither losing nor repeating a row."""
