"""The versioned summary store and the incremental refresh job."""
