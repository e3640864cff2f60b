"""DataFrame-to-DataFrame analyses over the event export and side tables."""
