"""Warehouse loads and text previews."""
