"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Late data is always accepted, so no job uses a watermark. Each row has a ``seq``: rows with equal
``seq`` are duplicates, and the highest ``seq`` wins for each key.
"""
