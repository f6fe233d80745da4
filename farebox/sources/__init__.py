"""Readers: trip feeds, Silver, the zone CSV, file listings and ledger tables."""
