"""Real-time services implemented as Structured Streaming queries.

Each ``start_*`` function takes a streaming DataFrame, its sinks and a ``state_dir``, and returns
the running query. ``every`` is the trigger interval; with ``None``, the query processes all
available data and stops. A service restarted with the same ``state_dir`` resumes from its
checkpoint.
"""
