"""Structured Streaming jobs that incrementally update stored results as files arrive.

No job uses a watermark, because orders, refunds and corrections must count however late they arrive.
"""
