"""Statistics and time series of the data values."""
