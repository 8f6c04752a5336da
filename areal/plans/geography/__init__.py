"""Boundaries, census tracts and flood zones, and areal interpolation of metrics between them."""
