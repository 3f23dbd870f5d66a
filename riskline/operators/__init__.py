"""DataFrame-to-DataFrame operators: ingest, features, scoring, monitoring, lifecycle."""
