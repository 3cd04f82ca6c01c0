"""Scans of landed feed tables, ZIP archives and feed XML."""
