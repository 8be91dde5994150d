"""Load, validate, report on and maintain university course catalogues with Spark."""

__version__ = "0.1.0"
