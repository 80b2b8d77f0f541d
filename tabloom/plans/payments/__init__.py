"""Profiling and fraud detection jobs for the payment feed."""
