"""Analyses of the cluster trace. Each takes DataFrames and returns a lazy DataFrame."""
