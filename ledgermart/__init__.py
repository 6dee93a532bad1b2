"""A PySpark general ledger warehouse, from CSV ingestion to the monthly trial balance."""

from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse"]
