"""Readers and writers: tables, extracts, case files and the sinks of the jobs."""
