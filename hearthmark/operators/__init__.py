"""DataFrame transformations and their fitted state, where applicable."""
