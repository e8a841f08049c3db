"""Reusable DataFrame operators: keep-latest merges, column patches, ranking,
paging, hierarchy walks and versioned table writes."""
