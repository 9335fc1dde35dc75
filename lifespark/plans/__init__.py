"""Multi-step jobs that read, compute and write: the dated lifecycle run,
its chained history, feed ingestion, cleaning and exports."""
