"""Structured Streaming versions of the ingest and the running reports.

Purchase files are read as they arrive with the declared schema.  Progress
and aggregation state live in the checkpoint folder of each query, so a
stopped query resumes where it left off without losing or doubling a row.
No watermark drops rows except in
:func:`marketlens.streaming.queries.run_late_data_watermark`, whose
purpose is to finalise months and discard rows that arrive too late.
"""
