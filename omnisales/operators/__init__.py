"""DataFrame-to-DataFrame operators: star schema, reports, analytics, quality, sampling."""
