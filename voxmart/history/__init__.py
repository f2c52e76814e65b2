"""Analyses of the staging history, which retains data that the warehouse overwrites or omits."""
