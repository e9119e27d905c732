"""DataFrame-to-DataFrame operators of the gauge model."""
