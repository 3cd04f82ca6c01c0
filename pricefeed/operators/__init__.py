"""DataFrame-to-DataFrame operators: cleaning, aggregates, series, audits."""
