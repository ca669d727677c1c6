"""Readers, writers and shared storage for intermediate job results."""
