"""Data sources and sinks: message feed, batch files, image store, warehouse and snapshots."""
