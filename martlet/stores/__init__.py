"""Warehouse state persisted across runs: models, the catalog, the lineage graph and errors.

Each store owns its tables and their write logic. Queries are served from those tables alone, so
they also work in later sessions.
"""
