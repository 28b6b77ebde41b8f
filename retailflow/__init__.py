"""Spark jobs for a bookshop's orders, payments, purchasing and inventory."""

__version__ = "0.1.0"
