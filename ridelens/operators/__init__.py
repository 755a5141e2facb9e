"""DataFrame-to-DataFrame operators over trip, station and correction tables."""
