"""Writers: stored objects and run reports."""
