"""Tables updated incrementally per batch or per week, and site and product history."""
