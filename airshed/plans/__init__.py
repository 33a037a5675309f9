"""Stored layers and the jobs that build and refresh them."""
