"""PySpark jobs for a box-office draft league report and a basketball statistics lake."""

__version__ = "0.1.0"
