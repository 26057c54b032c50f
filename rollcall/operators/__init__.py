"""DataFrame-to-DataFrame operators: staging, checks, loads, merges, audits."""
