"""DataFrame-to-DataFrame operators of the lake."""
