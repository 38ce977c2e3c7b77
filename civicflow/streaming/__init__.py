"""Structured Streaming jobs over arriving extract rows and delivery pages.

Every job keeps a checkpoint, writes through an idempotent sink, and can be
stopped and restarted without losing or repeating rows.
"""
