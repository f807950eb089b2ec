"""Warehouse staging models, shared facts and marts, with their storage and refresh logic."""
