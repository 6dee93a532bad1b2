"""Read-only reports, controls and models built on the ledger."""
