"""Time series reports, where a series is one metric at one site."""
