"""Marts, reports, analytics and models, and the runnable jobs over a folder of raw tables."""
