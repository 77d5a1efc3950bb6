"""tripflow: monthly taxi-trip drops cleaned, loaded, modelled, checked and reported on Spark."""

__version__ = "0.1.0"
