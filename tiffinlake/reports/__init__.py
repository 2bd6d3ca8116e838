"""Analytical reports on the star schema.

Each report takes a SparkSession and `data_dir`. Unless the report needs raw values, `data_dir` can
be a loaded warehouse (more efficient at scale) or a directory of export tables, cleaned on read.
"""
