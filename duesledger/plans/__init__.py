"""Ledger deltas, versioned publishing and the saved-report catalogue."""
