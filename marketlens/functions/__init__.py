"""Column expressions used by the operators; all built-in Spark functions."""

from . import prices, vendor

__all__ = ["prices", "vendor"]
