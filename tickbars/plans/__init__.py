"""Spark jobs that move data from the provider to the published table.

Jobs exchange data only through storage, so each can be run, stopped and rerun independently.
"""
