"""Streaming jobs that consume the topics and raw tables and resume from their checkpoints."""
