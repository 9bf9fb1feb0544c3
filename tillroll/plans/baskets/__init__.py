"""Market basket analysis: which products are ordered together."""
