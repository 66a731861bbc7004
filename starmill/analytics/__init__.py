"""Analyses of sales trends, customer behaviour and product performance."""
