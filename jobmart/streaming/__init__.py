"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Captures can arrive months late and must still be included, so these jobs use no watermark. Each
function that takes ``(spark, data_dir)`` reads a table as a file stream, processes any new files,
and returns the table it maintains. Rerunning with the same ``state_dir`` resumes from the last
checkpoint. The job classes accept any stream and can also run indefinitely.
"""
