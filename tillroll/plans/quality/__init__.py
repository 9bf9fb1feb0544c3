"""Data quality checks on the sales history, for issues that the reports would otherwise hide."""
