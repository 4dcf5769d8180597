"""Structured Streaming jobs over landed event files.

The streaming layer reuses the batch operators: stateful aggregates run as
streaming aggregations with a watermark, and graph publication runs inside
``foreachBatch`` on the batch operators. Every query keeps its own
checkpoint, so a restart resumes where it stopped and files are read once.
"""
