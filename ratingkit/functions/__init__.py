"""Column expressions shared by operators and jobs."""

from ratingkit.functions import ratings

__all__ = ["ratings"]
