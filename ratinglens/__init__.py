"""Rating analytics and title-to-title recommendation on PySpark."""

__version__ = "0.1.0"
