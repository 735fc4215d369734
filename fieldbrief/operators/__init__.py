"""DataFrame transformations that process all trials at once."""
