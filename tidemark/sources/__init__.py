"""Inputs and outputs: table loaders, JSON folder scans, landing and table store."""
