"""Jobs that span multiple warehouse layers."""
