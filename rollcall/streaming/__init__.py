"""Tables maintained incrementally with Structured Streaming.

Documents can arrive months late and more than once, so nothing here uses a watermark. Each table
converges to the result of a batch job, regardless of batch boundaries, arrival order or restarts.
"""
