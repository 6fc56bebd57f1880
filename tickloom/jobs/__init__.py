"""Batch jobs that write tables and publish messages. Each is safe to interrupt and rerun."""
