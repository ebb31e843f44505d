"""Lazy query plans for the encounter and charge report and its intermediate stages."""
