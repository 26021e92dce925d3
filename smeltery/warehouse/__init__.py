"""Warehouse storage layout and the transformations that build the silver and gold layers."""
