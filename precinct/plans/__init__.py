"""Runnable jobs: each reads the incident tables of a folder and returns a DataFrame."""
