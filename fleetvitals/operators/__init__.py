"""DataFrame-to-DataFrame transformations, one module per kind of telemetry."""
