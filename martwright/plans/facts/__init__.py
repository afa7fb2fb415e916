"""Jobs that build transaction, snapshot and factless fact tables."""
