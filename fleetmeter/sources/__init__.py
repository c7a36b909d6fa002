"""Input tables with declared schemas, and decoders for the monitoring services' responses."""
