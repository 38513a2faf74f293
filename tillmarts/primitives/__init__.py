"""Skew-resistant joins, rankings and searches that stay distributed when one key holds most rows."""
