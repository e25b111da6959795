"""Writers for result tables, the ride topic and the search index."""
