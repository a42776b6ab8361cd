"""Ingestion of invoices and bills from the accounting service, and the reports built on them."""
