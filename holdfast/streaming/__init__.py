"""Structured Streaming jobs. Each resumes from the checkpoint stored in its output folder."""
