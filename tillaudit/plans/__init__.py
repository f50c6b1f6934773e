"""Audit plans: versioned state, result sinks, and the per-market audit run."""
