"""Reporting tables built from staged data: ledgers, balances, customer activity and audit trails."""
