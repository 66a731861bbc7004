"""Warehouse models as DataFrame plans: cleaning, the star schema, reports and exploration."""
