"""DataFrame operators: ordered sequence scans, vote pairing and sessions,
reports, batching, sketches and graph components."""
