"""Table maintenance jobs for correctness and read performance: merges, deletions, backfills and compaction."""
