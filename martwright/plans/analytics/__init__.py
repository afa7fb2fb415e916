"""Jobs that derive rankings, estimates and models from fact data."""
