"""Table lineage: a directed graph of nodes and edges, and the transformations behind them."""
