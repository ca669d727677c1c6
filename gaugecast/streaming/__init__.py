"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Arbitrarily late records are accepted, so there is no watermark and streaming state would grow without
bound. The jobs are therefore stateless: each micro-batch updates only the affected table partitions.
"""
