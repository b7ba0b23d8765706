"""DataFrame-to-DataFrame transformations for reports and related analyses."""
