"""Runnable jobs built from the operators."""
