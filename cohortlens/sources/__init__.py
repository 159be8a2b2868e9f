"""Readers for the raw delivery tables and the old CSV export."""
