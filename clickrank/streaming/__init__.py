"""Structured Streaming jobs: watermarks, once-only window emission, checkpoints."""
