"""Scans of landed inputs and stored state tables."""
