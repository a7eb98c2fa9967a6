"""The data catalog: assets, users, access grants and quality metrics."""
