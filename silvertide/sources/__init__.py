"""Reading and landing Bronze tables."""
