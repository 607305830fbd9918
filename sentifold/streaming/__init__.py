"""Tables maintained incrementally with Structured Streaming.

None of these jobs sets a watermark, so rows are processed and duplicates detected however late they arrive.
"""
