"""The shop's source tables and their input formats: CSV exports, JSON pages, versions and snapshots."""
