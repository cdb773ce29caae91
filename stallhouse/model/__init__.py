"""Definitions of the staging, dimension, fact and mart tables as lazy DataFrames."""
