"""DataFrame-to-DataFrame operators of the compliance and water-quality jobs."""
