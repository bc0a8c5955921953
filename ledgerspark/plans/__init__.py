"""End-to-end jobs over a folder of landed tables."""
