"""Data retention jobs that archive or erase rows from the live tables."""
