"""DataFrame-to-DataFrame transforms of the catalogue jobs."""
