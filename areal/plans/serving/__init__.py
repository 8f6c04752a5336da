"""Serving-layer neighborhood tables and the analyses built on them."""
