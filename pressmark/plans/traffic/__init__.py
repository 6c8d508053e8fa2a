"""Pageview analytics, including joins with the editorial tables."""
