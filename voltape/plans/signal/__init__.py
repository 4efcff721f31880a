"""Compute the momentum signal from trades, spot prices and load errors, and publish it as facts."""
