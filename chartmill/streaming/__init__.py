"""Streaming jobs that update tables incrementally as extract files arrive.

These jobs set no watermark: corrections to health records arrive months late and must be processed.
Checkpoints and state are stored alongside the warehouse tables, so restarting a job with the same
warehouse resumes where it stopped, without losing or duplicating rows.
"""
