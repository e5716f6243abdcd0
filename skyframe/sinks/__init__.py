"""Writers: the catalogue store, exports and manifests."""
