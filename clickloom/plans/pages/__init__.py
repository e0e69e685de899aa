"""Page navigation analytics."""
