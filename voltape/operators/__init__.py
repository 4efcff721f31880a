"""Skew-tolerant DataFrame operators that take their columns as arguments."""
