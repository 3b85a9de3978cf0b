"""Warehouse operators: staging, core, marts, dashboards, quality, analyses and history."""
