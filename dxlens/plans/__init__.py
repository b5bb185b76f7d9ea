"""Whole jobs composed from the operators, and ready-to-run entry points."""
