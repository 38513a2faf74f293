"""Approximate aggregations using mergeable sketches: one pass over the POS lines, with bounded shuffle per group."""
