"""Data steps of the reconciliation, as DataFrame-to-DataFrame functions."""
