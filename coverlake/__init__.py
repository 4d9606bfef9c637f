"""A Bronze / Silver / Gold lake for versioned social-insurance histories, built on PySpark."""

__version__ = "0.1.0"
