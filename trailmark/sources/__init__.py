"""Readers for stored tables and uploaded export documents."""
