"""DataFrame-to-DataFrame operators: validation, flattening, segments, reports, audits."""
