"""The star-schema loader: type casting, dimension lookups and change-only appends."""
