"""DataFrame-to-DataFrame operators of the layered pipeline."""
