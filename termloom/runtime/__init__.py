"""How work is laid out on a cluster: sessions, shared storage, partitioning and size checks."""
