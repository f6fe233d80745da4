"""Writers: Bronze units, Silver years, the Gold fact table and the run ledger."""
