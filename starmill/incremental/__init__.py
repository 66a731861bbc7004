"""Incremental loads that apply a delivery to stored tables without a full reload."""
