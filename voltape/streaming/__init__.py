"""Incremental jobs built on Structured Streaming.

Each job is a function that processes the data received since its last run and then stops. All
state is persisted in its working directory, so every run is a restart and is safe to retry.
"""
