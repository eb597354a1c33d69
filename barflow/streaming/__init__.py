"""Streaming jobs.

Each job takes a session and the input folder, processes all available files, and returns its
persisted result. A rerun with the same `out_dir` resumes from the checkpoint, whether the previous
run completed or was interrupted.

Bars and forecasts may arrive months late and must still be processed, so no watermark could bound
a state store. State is kept in partitioned Parquet tables instead; see `sources.stored`.
"""
