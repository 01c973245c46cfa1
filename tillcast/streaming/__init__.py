"""Streaming jobs.

Each job reads a table in the data folder as a file stream, processes all available files, and returns its stored
result. When rerun with the same ``output_dir``, it resumes from its checkpoint and reads only new files.
Pass a ``StreamConfig`` with an interval to keep it running instead.

Sales lines and forecasts can arrive arbitrarily late and must still be included, so no job uses a watermark. State
therefore grows with history. It is kept in stored tables, with one delta per batch, rather than in Spark's state store.
"""
