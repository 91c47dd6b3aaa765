"""Reports, time series and models over daily city temperatures."""
