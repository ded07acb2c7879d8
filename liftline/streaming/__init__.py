"""Structured Streaming jobs.

No job uses a watermark, because experiment results must not depend on how late a row arrives. Each job keeps its
checkpoint in its ``Store``, so restarting it with the same store resumes without losing or duplicating rows.
"""
