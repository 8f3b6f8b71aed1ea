"""Streaming jobs that incrementally update stored tables as commits and review events arrive.

Crawlers deliver rows weeks or months late, so these jobs use no watermark: late and out-of-order
rows always update the result. Each job takes a streaming DataFrame, for example from
``read_parquet_stream``, and returns the running query. Each job needs its own ``output``;
restarting with the same one resumes the job.
"""
