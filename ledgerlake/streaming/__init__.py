"""Structured Streaming jobs: landing-folder conversion, staging appends, running daily measures."""
