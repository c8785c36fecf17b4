"""Timepoint: public-transport punctuality on Spark, from raw feeds to reports."""

__version__ = "0.1.0"
