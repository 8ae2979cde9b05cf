"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a directory for its tables and checkpoint. Restarting
with the same directory resumes from the checkpoint. By default, a job processes all available data and stops;
with ``every="1 minute"`` it runs on a processing-time trigger. Crawlers find articles years after publication,
so no job sets a watermark, which would drop this late data.
"""
