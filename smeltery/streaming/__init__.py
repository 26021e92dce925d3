"""Streaming loads. Each builder takes streaming DataFrames and returns a load that is ready to start.

Results do not depend on arrival order, batch sizes or restarts. No load uses a watermark: orders
can arrive months late or be dated decades in the future, so any watermark would drop rows.
"""
