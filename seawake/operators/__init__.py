"""DataFrame operators: cleaning, upserts and ids, fleet lookups, statistics and checks."""
