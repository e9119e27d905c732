"""Incremental mode: keep the observation table current from a stream of arrivals."""
