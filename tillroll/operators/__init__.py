"""Domain-agnostic distributed operators: ranking, quantiles, upserts, graph algorithms and clustering."""
