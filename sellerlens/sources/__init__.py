"""Input tables, the retail calendar, seller snapshots and table sinks."""
