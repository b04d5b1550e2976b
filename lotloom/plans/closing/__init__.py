"""Order closing: report completed work orders to the ERP and reconcile them against receipts."""
