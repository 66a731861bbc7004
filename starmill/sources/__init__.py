"""Table storage and readers for deliveries and extracts."""
