"""Structured Streaming jobs. Each resumes from its checkpoint with exactly-once semantics.

The jobs do not use watermarks because events can arrive days late and must still be processed.
"""
