"""How jobs meet the cluster: sessions, size limits, shared folders and concurrent actions."""
