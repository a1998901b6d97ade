"""Inputs and outputs: archive listings, landed records, raw and stored tables."""
