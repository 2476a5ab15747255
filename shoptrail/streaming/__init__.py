"""Structured Streaming jobs.

No job sets a watermark, because clicks and actions can arrive days late and must still be counted.
Every job checkpoints its offsets and writes with exactly-once semantics, so it can be stopped and
restarted at any point.
"""
