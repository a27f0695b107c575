"""Audits, worklists and estimates that explain the report or extend it beyond the top ten categories."""
