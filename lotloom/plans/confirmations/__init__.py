"""Production confirmations: post each order's finished operations to the ERP and track them in a ledger."""
