"""End-to-end jobs of the warehouse, as DataFrame functions."""
