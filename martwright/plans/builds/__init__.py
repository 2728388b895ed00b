"""Warehouse-wide jobs: full and gated builds, nightly updates, and trial builds to test changes."""
