"""DataFrame-to-DataFrame operators over the loan tables."""
