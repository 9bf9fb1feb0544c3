"""Analyses of revenue, rankings, prices, orders and availability."""
