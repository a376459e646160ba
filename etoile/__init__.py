"""etoile: validated, resumable loads of a retail star schema and sales analytics on Spark."""

__version__ = "0.1.0"
