"""DataFrame-to-DataFrame operators of the lifecycle jobs."""
