"""Jobs that profile, audit and reconcile the sources."""
