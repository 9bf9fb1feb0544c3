"""Approximate queries that use sketches and samples to trade a small error for a much lower cost."""
