"""Land records and parcel shapes: the snapshot, vacancy metrics and spatial analysis."""
