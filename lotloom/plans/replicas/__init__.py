"""Reporting replicas of the MES label and hold tables, synced from their change logs."""
