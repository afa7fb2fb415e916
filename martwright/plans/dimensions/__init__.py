"""Jobs that build and maintain dimension and bridge tables."""
