"""Data sources and storage: landing areas, exported tables and the warehouse."""
