"""DataFrame transformations for the refresh pipeline. None of them reads from a source directly."""
