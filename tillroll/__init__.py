"""Sales analytics on Spark for a chain of shops that each send one CSV file of order lines per hour."""

__version__ = "0.1.0"
