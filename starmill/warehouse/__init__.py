"""The persisted warehouse: layers, loads and the full refresh."""
