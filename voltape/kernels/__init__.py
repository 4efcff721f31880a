"""Small NumPy routines that run inside tasks, on rows that Spark has grouped and sorted."""
