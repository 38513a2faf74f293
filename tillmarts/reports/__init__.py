"""Year-over-year sales reports by time, geography, product, promotion and site."""
