"""Streaming jobs that incrementally update tables as captures and scores arrive.

Late data is never dropped, so these jobs use no watermark and keep their state on disk.
"""
