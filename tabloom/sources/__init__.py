"""Readers, writers and persistent stores."""
