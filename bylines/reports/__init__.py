"""Reports that put the profile metrics and the trust score in context."""
