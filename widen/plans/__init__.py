"""End-to-end jobs over the bank and movie tables."""
