"""Jobs that build the normalized, integrated core layer and its history tables."""
