"""Audit evidence: run fingerprints, certification, replays, sampling and archive integrity checks."""
