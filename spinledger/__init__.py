"""Spinledger: a warehouse of music listening history, built and analysed with PySpark."""

__version__ = "0.1.0"
