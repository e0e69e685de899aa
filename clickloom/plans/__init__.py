"""Batch analyses, organized by domain.

Each module contains DataFrame transformations, and jobs of the form ``job(spark, source, ...)`` that read the input
tables, apply those transformations and write any outputs.
"""
