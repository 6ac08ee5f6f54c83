"""Batch jobs that write tables. Rerunning a job never duplicates its output."""
