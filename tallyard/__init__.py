"""Customer, order, click and product analytics as PySpark jobs."""

__version__ = "0.1.0"
