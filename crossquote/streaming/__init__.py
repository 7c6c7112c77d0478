"""Structured Streaming jobs.

A job is a function that takes streaming DataFrames and a store and returns a list of outputs. `runner`
starts them, either to process the available backlog and stop or to run continuously.
"""
