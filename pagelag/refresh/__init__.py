"""Refresh a warehouse from newer dumps and report the resulting changes."""
