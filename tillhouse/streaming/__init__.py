"""Structured Streaming jobs for incoming order lines.

Data can arrive arbitrarily late, so the jobs use no watermarks and never drop late records. Each job checkpoints
to its output directory and resumes from there without data loss or duplicates.
"""
