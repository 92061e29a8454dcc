"""Jobs composed from the operators: campaign loads, syncs, reports, models."""
