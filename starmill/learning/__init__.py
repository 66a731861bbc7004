"""Models trained on the star schema for scoring, clustering, forecasting and classification."""
