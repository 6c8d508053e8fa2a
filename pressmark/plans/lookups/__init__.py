"""Clustered tables and indexes that avoid full table scans."""
