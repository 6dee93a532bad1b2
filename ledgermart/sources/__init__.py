"""Data access layer: table and feed definitions, the warehouse, CSV files and the audit log."""
