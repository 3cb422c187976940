"""Warehouse models: staging views, intermediate views and marts."""
