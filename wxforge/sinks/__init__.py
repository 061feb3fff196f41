"""Writers: CSV export and the versioned publishing store."""
