"""DataFrame operators: reshaping, lookups, deduplication, ids and table mutations."""
