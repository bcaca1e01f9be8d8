"""Screens, audits and performance reports, implemented as DataFrame transformations."""
