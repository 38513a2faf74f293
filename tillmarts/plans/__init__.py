"""The weekly refresh pipeline: composes transformations over the sources and publishes the output tables."""
