"""Running Python functions on executors, see :mod:`ratingkit.workers`."""

from ratingkit.workers import map_batches, send_package

__all__ = ["map_batches", "send_package"]
