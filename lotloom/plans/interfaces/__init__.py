"""Nightly load of the interface tables read by the ERP and the MES."""
