"""Streaming jobs that keep tables up to date. Each resumes from a checkpoint stored alongside its output."""
