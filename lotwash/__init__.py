"""Profile, clean and price used-car listings with PySpark."""

__version__ = "0.1.0"
