"""Year-over-year retail data marts built from point-of-sale (POS) lines with plain PySpark."""

from tillmarts.settings import LiquorRule, Settings

__all__ = ["LiquorRule", "Settings"]
