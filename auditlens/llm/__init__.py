"""Operators for preparing large text corpora: filtering, de-duplication, scanning, scoring and packing."""
