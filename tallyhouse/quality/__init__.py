"""Data quality: rule declarations, violation reports, and data profiling to help decide which rules to declare."""
