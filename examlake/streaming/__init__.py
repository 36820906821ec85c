"""Structured Streaming jobs. Each returns a started query that checkpoints to the lake.

Exams can arrive months late and retries days late, and neither may be dropped, so these jobs do
not use watermarks. State is stored per output key, never per input row of a join.
"""
