"""Structured Streaming variants of the refresh jobs.

A case snapshot restates all history, so a stream never sums snapshots: the
snapshot refresh replaces the published table with a rebuild from the newest
snapshot seen, and the listing watch keeps one running maximum per date in
the stream's state store. Progress lives in the stream checkpoint below the
shared ``spark.checkpoint.dir``, so a restarted query neither loses nor
double-counts input.
"""
