"""Machine sensor buffer archiving and time series analysis. Each series is keyed by feed and device."""
