"""Tables maintained incrementally with Structured Streaming.

Claims and payments can arrive years late and must still be counted, so no job sets a watermark. Each
job produces the same table as its batch equivalent, regardless of batch size, order or restarts.
"""
