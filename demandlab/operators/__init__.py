"""DataFrame-to-DataFrame operators over the ridership panel."""
