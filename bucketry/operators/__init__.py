"""DataFrame operators: validation, set actions, log replay, scans and counters."""
