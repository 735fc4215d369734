"""Tables updated incrementally from streams of plots, records, summaries and model calls."""
