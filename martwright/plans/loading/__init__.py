"""Jobs that load source data into staging and current-state tables."""
