"""Batch jobs, grouped by domain.

Each job has two functions. The core function takes DataFrames, tables and parameters. The entry
point takes ``(spark, data_dir)``, reads the input tables from that folder and calls the core
function. Anything it writes goes to a new location in the cluster's shared folder.
"""
