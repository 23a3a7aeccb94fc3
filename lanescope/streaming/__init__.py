"""Structured Streaming jobs over incoming trade files and the revision feed.

None of them sets a watermark. Flows for past years and redelivered revisions can arrive at any time, and a watermark
would drop some of them depending on micro-batch boundaries.
"""
