"""DataFrame-to-DataFrame operators of the panel library."""
