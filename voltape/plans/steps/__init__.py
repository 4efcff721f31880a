"""Individual steps of the signal and loader pipelines, exposed as standalone jobs.

Use them to debug an unexpected result by inspecting each step's output for the same input tables.
"""
