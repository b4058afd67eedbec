"""The live delivery feed as Structured Streaming jobs."""
