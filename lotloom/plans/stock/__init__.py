"""Finished-goods stock: sync box receipts and reversals from the ERP to the MES, and audit the sync."""
