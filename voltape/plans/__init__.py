"""Batch jobs, organized by domain.

Each module defines DataFrame transformations, followed by the jobs that apply them to a directory
of input tables. The adjacent ``sql`` directory defines each job's expected result for the tests.
"""
