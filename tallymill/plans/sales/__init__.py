"""Revenue and order reports over the sales tables."""
