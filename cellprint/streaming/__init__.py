"""Structured Streaming forms of the jobs: per-cell hourly counts, continuous
location, continuous quality prediction and hourly RTT location."""
