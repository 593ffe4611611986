"""Structured Streaming jobs that resume from checkpoints without data loss or double counting.

Interviews and files can arrive years late and must still be processed, so no job sets a watermark.
"""
