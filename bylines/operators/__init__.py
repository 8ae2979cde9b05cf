"""DataFrame transformations for per-author metrics, trust scores and profiles."""
