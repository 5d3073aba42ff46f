"""DataFrame operators of the panel: ingest, clean, series, analytics, audits."""
