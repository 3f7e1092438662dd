"""Structured Streaming jobs over landing folders that receive new files.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder, and processes what has landed (``availableNow``), so it
can be run on a schedule or kept running. A restart resumes from the
checkpoint without counting a file twice or skipping one.
"""
